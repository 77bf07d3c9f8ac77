"""Jobs that compute and persist the hourly and daily rollups."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from streetgauge.functions.clock import DAY, HOUR, start_of_day, truncate_to_hour
from streetgauge.jobs.common import clock, last_complete_days
from streetgauge.operators import rollups
from streetgauge.sources.schemas import DAILY_SUMMARY, READING, SENSOR, SNAPSHOT
from streetgauge.sources.warehouse import Warehouse


def hourly_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    city_id: int | None = None,
    sensor_type_id: int | None = None,
    hour: datetime | None = None,
) -> DataFrame:
    """Compute the hourly rollup from the readings without persisting it. Filters set to None are not applied."""
    warehouse = Warehouse.open(spark, data_dir)
    return _compute_snapshots(
        warehouse, city_id, sensor_type_id, hour, later_hours=False
    ).drop("value_sum")


def refresh_hourly_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    city_id: int | None = None,
    sensor_type_id: int | None = None,
    hour: datetime | None = None,
    later_hours: bool = False,
    as_of: datetime | None = None,
) -> DataFrame:
    """Upsert the snapshots for a city, sensor type and hour, and return the table.

    Filters set to None are not applied. ``hour`` may be any timestamp within the hour. If ``later_hours`` is set,
    all subsequent hours are refreshed too.
    """
    warehouse = Warehouse.open(spark, data_dir)
    snapshots = _compute_snapshots(
        warehouse, city_id, sensor_type_id, hour, later_hours
    )
    rollups.upsert_snapshots(warehouse, snapshots, clock(as_of))
    return warehouse.read(SNAPSHOT).drop("value_sum")


def backfill_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = None,
    hours: int = 24,
) -> DataFrame:
    """Upsert the last ``hours`` snapshots for each city and type with an active sensor, and return the table."""
    warehouse = Warehouse.open(spark, data_dir)
    as_of = clock(as_of)
    until = truncate_to_hour(as_of) + HOUR
    readings = warehouse.read(READING, since=until - hours * HOUR, until=until)
    sensors = rollups.filter_active_city_types(warehouse.read(SENSOR))
    rollups.upsert_snapshots(
        warehouse, rollups.build_hourly_snapshots(readings, sensors), as_of
    )
    return warehouse.read(SNAPSHOT).drop("snapshot_id", "value_sum")


def daily_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    city_id: int | None = None,
    day: date | None = None,
    all_days: bool = False,
    as_of: datetime | None = None,
) -> DataFrame:
    """Compute the daily rollup for ``day`` (default: yesterday) from the readings without persisting it."""
    return _compute_summaries(
        Warehouse.open(spark, data_dir), city_id, day, all_days, as_of
    )


def refresh_daily_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    city_id: int | None = None,
    day: date | None = None,
    all_days: bool = False,
    as_of: datetime | None = None,
) -> DataFrame:
    """Upsert the summaries for ``day`` (default: yesterday) and return the table."""
    warehouse = Warehouse.open(spark, data_dir)
    as_of = clock(as_of)
    rollups.upsert_summaries(
        warehouse, _compute_summaries(warehouse, city_id, day, all_days, as_of), as_of
    )
    return warehouse.read(DAILY_SUMMARY)


def _compute_snapshots(
    warehouse: Warehouse,
    city_id: int | None,
    sensor_type_id: int | None,
    hour: datetime | None,
    later_hours: bool,
) -> DataFrame:
    since = truncate_to_hour(hour) if hour else None
    readings = warehouse.read(
        READING, since=since, until=since + HOUR if hour and not later_hours else None
    )
    return rollups.build_hourly_snapshots(
        readings,
        rollups.filter_sensors(warehouse.read(SENSOR), city_id, sensor_type_id),
    )


def _compute_summaries(
    warehouse: Warehouse,
    city_id: int | None,
    day: date | None,
    all_days: bool,
    as_of: datetime | None,
) -> DataFrame:
    day_start = start_of_day(day or last_complete_days(as_of, 1)[0])
    readings = (
        warehouse.read(READING)
        if all_days
        else warehouse.read(READING, since=day_start, until=day_start + DAY)
    )
    return rollups.build_daily_summaries(
        readings, rollups.filter_sensors(warehouse.read(SENSOR), city_id)
    )
