"""Aggregate readings by city, sensor type and period, and maintain the hourly and daily rollup tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    greatest,
    least,
    lit,
)

from streetgauge.functions.clock import hour_start, timestamp_lit, utc_date
from streetgauge.functions.decimals import mean
from streetgauge.plans.joins import aggregate_with_lookup, skew_join
from streetgauge.plans.staging import checkpoint
from streetgauge.sources.schemas import DAILY_SUMMARY, READING, SENSOR, SNAPSHOT, Layout
from streetgauge.sources.table import Batch
from streetgauge.sources.warehouse import Warehouse

CITY_TYPE_KEYS = ["city_id", "sensor_type_id"]


def reading_total_aggs() -> list[Column]:
    """Return the aggregate expressions that compute totals from raw readings."""
    return [
        F.sum("reading_value").alias("value_sum"),
        F.min("reading_value").alias("min_value"),
        F.max("reading_value").alias("max_value"),
        count("*").alias("reading_count"),
        count_if("is_anomaly").alias("anomaly_count"),
    ]


def merge_total_aggs() -> list[Column]:
    """Return the aggregate expressions that roll totals up to a coarser grain."""
    return [
        F.sum("value_sum").alias("value_sum"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.sum("reading_count").alias("reading_count"),
        F.sum("anomaly_count").alias("anomaly_count"),
    ]


def aggregate_sensor_totals(readings: DataFrame, **periods: Column) -> DataFrame:
    return (
        readings.withColumns(periods)
        .groupBy("sensor_id", *periods)
        .agg(*reading_total_aggs())
    )


def aggregate_totals_by(
    readings: DataFrame,
    sensors: DataFrame,
    group_cols: Sequence[str],
    **periods: Column,
) -> DataFrame:
    """Aggregate readings by period and the sensor's ``group_cols``. Readings with no match in ``sensors`` are dropped."""
    with_periods = readings.withColumns(periods)
    lookup = sensors.select("sensor_id", *group_cols)
    return aggregate_with_lookup(
        with_periods,
        lookup,
        "sensor_id",
        list(periods),
        reading_total_aggs(),
        merge_total_aggs(),
    )


def merge_totals(
    left_totals: DataFrame, right_totals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge two sets of totals with a full outer join on ``keys``.

    A union followed by a groupBy would hold each total twice in one task.
    """

    def get_column_pair(name: str) -> tuple[Column, Column]:
        return col(f"totals.{name}"), col(f"more.{name}")

    def add_null_safe(left: Column, right: Column) -> Column:
        return coalesce(left + right, left, right)

    merge_funcs = dict.fromkeys(keys, coalesce) | dict.fromkeys(
        ("value_sum", "reading_count", "anomaly_count"), add_null_safe
    )
    merge_funcs |= {"min_value": least, "max_value": greatest}
    joined = left_totals.alias("totals").join(
        right_totals.alias("more"),
        [equal_null(*get_column_pair(key)) for key in keys],
        "full",
    )
    return joined.select(
        *[
            merge_func(*get_column_pair(name)).alias(name)
            for name, merge_func in merge_funcs.items()
        ]
    )


def mean_value(scale: int) -> Column:
    """Return ``value_sum / reading_count`` to ``scale`` decimal places."""
    return mean(col("value_sum"), col("reading_count"), scale)


def filter_sensors(
    sensors: DataFrame, city_id: int | None = None, sensor_type_id: int | None = None
) -> DataFrame:
    """Filter sensors by city and type. Pass None to skip either filter."""
    for name, value in zip(CITY_TYPE_KEYS, (city_id, sensor_type_id), strict=True):
        if value is not None:
            sensors = sensors.filter(col(name) == value)
    return sensors


def filter_active_city_types(sensors: DataFrame) -> DataFrame:
    """Return all sensors, active or not, whose (city, type) pair has at least one active sensor."""
    return skew_join(
        sensors,
        sensors.filter("is_active").select(*CITY_TYPE_KEYS).distinct(),
        CITY_TYPE_KEYS,
        "left_semi",
    )


def build_hourly_snapshots(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Build one snapshot per city, type and hour with readings. ``alert_count`` counts anomalous readings."""
    return _to_snapshots(
        aggregate_totals_by(
            readings, sensors, CITY_TYPE_KEYS, snapshot_hour=hour_start("reading_at")
        )
    )


def build_daily_summaries(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Build one summary per city, date and type with readings."""
    return _to_summaries(
        aggregate_totals_by(
            readings, sensors, CITY_TYPE_KEYS, summary_date=utc_date("reading_at")
        )
    )


def upsert_snapshots(
    warehouse: Warehouse,
    snapshots: DataFrame,
    as_of: datetime,
    batch: Batch | None = None,
) -> None:
    """Upsert snapshots. Matched rows keep their id, and unmatched stored rows are unchanged."""
    table = warehouse.table(SNAPSHOT)
    updates = table.with_new_ids(
        snapshots.withColumn("computed_at", timestamp_lit(as_of))
    )
    table.upsert(
        updates, batch, merge={"snapshot_id": lambda stored, _: stored.snapshot_id}
    )


def increment_snapshots(
    warehouse: Warehouse, snapshots: DataFrame, as_of: datetime, batch: Batch
) -> None:
    """Incrementally merge snapshots of new readings into the stored ones, without rescanning earlier readings."""
    table = warehouse.table(SNAPSHOT)
    table.upsert(
        table.with_new_ids(snapshots.withColumn("computed_at", timestamp_lit(as_of))),
        batch,
        merge={
            "snapshot_id": lambda stored, _: stored.snapshot_id,
            "avg_value": lambda a, b: mean(
                a.value_sum + b.value_sum, a.reading_count + b.reading_count, 4
            ),
            "min_value": lambda a, b: least(a.min_value, b.min_value),
            "max_value": lambda a, b: greatest(a.max_value, b.max_value),
            "reading_count": lambda a, b: a.reading_count + b.reading_count,
            "alert_count": lambda a, b: a.alert_count + b.alert_count,
            "value_sum": lambda a, b: a.value_sum + b.value_sum,
        },
    )


def upsert_summaries(
    warehouse: Warehouse,
    summaries: DataFrame,
    as_of: datetime,
    batch: Batch | None = None,
) -> None:
    """Upsert daily summaries. Matched rows keep their id and any existing ``health_score``."""
    table = warehouse.table(DAILY_SUMMARY)
    updates = summaries.withColumns(
        {"health_score": lit(None).cast("int"), "computed_at": timestamp_lit(as_of)}
    )
    table.upsert(
        table.with_new_ids(updates),
        batch,
        merge={
            "summary_id": lambda stored, _: stored.summary_id,
            "health_score": lambda stored, _: stored.health_score,
        },
    )


def refresh_affected_rollups(
    warehouse: Warehouse, new_readings: DataFrame, as_of: datetime
) -> DataFrame:
    """Recompute the snapshots and daily summaries affected by ``new_readings``, and upsert those that changed.

    The readings must already be stored. Returns the stored snapshots for all affected hours, regardless of age,
    with a ``new_readings`` count for each.
    """
    sensors = warehouse.read(SENSOR)
    key_cols = list(SNAPSHOT.key)
    hour = hour_start("reading_at")
    new_counts = aggregate_totals_by(
        new_readings, sensors, CITY_TYPE_KEYS, snapshot_hour=hour
    ).select(*key_cols, col("reading_count").alias("new_readings"))
    stored_readings = _read_matching_partitions(warehouse, READING, new_readings)
    hourly_totals = checkpoint(
        aggregate_totals_by(
            stored_readings, sensors, CITY_TYPE_KEYS, snapshot_hour=hour
        ).join(new_counts, key_cols, "left")
    )
    daily_totals = hourly_totals.groupBy(
        *CITY_TYPE_KEYS, utc_date("snapshot_hour").alias("summary_date")
    ).agg(*merge_total_aggs(), F.sum("new_readings").alias("new_readings"))
    affected_hours = hourly_totals.filter("new_readings > 0")
    snapshots = _to_snapshots(affected_hours)
    summaries = _to_summaries(daily_totals.filter("new_readings > 0"))
    upsert_snapshots(
        warehouse, _filter_changed_rows(warehouse, SNAPSHOT, snapshots), as_of
    )
    upsert_summaries(
        warehouse, _filter_changed_rows(warehouse, DAILY_SUMMARY, summaries), as_of
    )
    return _read_matching_partitions(warehouse, SNAPSHOT, snapshots).join(
        affected_hours.select(*key_cols, "new_readings"), key_cols
    )


def _read_matching_partitions(
    warehouse: Warehouse, spec: Layout, df: DataFrame
) -> DataFrame:
    table = warehouse.table(spec)
    return table.read(days=table.days_of(df))


def _filter_changed_rows(
    warehouse: Warehouse, spec: Layout, df: DataFrame
) -> DataFrame:
    return df.join(
        _read_matching_partitions(warehouse, spec, df), df.columns, "left_anti"
    )


def _to_snapshots(totals: DataFrame) -> DataFrame:
    return totals.select(
        *SNAPSHOT.key,
        mean_value(4).alias("avg_value"),
        "min_value",
        "max_value",
        "reading_count",
        col("anomaly_count").alias("alert_count"),
        "value_sum",
    )


def _to_summaries(totals: DataFrame) -> DataFrame:
    return totals.select(
        *DAILY_SUMMARY.key,
        mean_value(4).alias("avg_value"),
        "min_value",
        "max_value",
        col("reading_count").alias("total_readings"),
        col("anomaly_count").alias("total_anomalies"),
    )
