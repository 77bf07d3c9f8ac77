"""Read-only reports on readings, cities and alerts.

Lookback windows start ``hours`` or ``days`` before ``as_of`` and have no upper bound, so rows from devices
whose clocks run ahead are still included. Reports with a daily grain cover complete days before ``as_of``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from streetgauge.functions.clock import DAY, HOUR, start_of_day
from streetgauge.functions.health import STALE_AFTER
from streetgauge.jobs.common import clock, last_complete_days, read_fleet
from streetgauge.operators import (
    alerts,
    cities,
    fleet,
    readings,
    sketches,
    status,
    trends,
)
from streetgauge.sources.schemas import (
    ALERT,
    ALERT_TYPE,
    CITY,
    COUNTRY,
    READING,
    SENSOR,
    SENSOR_TYPE,
)
from streetgauge.sources.warehouse import Warehouse


def scan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings enriched with sensor, sensor type, city, date and hour."""
    warehouse = Warehouse.open(spark, data_dir)
    return readings.enrich_readings(warehouse.read(READING), read_fleet(warehouse))


def reading_context(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = None,
    hours: int = 24,
) -> DataFrame:
    """Return each recent reading with its previous and next values, rolling statistics, trend and z-score."""
    warehouse = Warehouse.open(spark, data_dir)
    return readings.compute_reading_context(
        warehouse.read(READING, since=clock(as_of) - hours * HOUR),
        read_fleet(warehouse),
    )


def sensor_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet as an indented hierarchy of country, city, sensor type and sensor."""
    warehouse = Warehouse.open(spark, data_dir)
    return fleet.build_sensor_hierarchy(
        warehouse.read(COUNTRY), warehouse.read(CITY), read_fleet(warehouse)
    )


def sensor_uptime(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None, days: int = 30
) -> DataFrame:
    """Compute each active sensor's daily uptime, defined as the share of the day it was not stale."""
    warehouse = Warehouse.open(spark, data_dir)
    first_day, last_day = last_complete_days(as_of, days)
    period_readings = warehouse.read(
        READING,
        since=start_of_day(first_day) - STALE_AFTER,
        until=start_of_day(last_day) + DAY,
    )
    return status.compute_sensor_uptime(
        warehouse.read(SENSOR), period_readings, first_day, last_day
    )


def top_anomalous_sensors(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = None,
    days: int = 7,
    top: int = 3,
) -> DataFrame:
    """Return the sensors with the highest anomaly rates in each city."""
    warehouse = Warehouse.open(spark, data_dir)
    since = clock(as_of) - days * DAY
    return cities.top_anomalous_sensors(
        warehouse.read(READING, since=since), read_fleet(warehouse), top
    )


def city_type_rollup(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None, days: int = 7
) -> DataFrame:
    """Aggregate readings and anomalies by city and sensor type, with city subtotals and a grand total."""
    warehouse = Warehouse.open(spark, data_dir)
    return cities.build_city_type_rollup(
        warehouse.read(READING, since=clock(as_of) - days * DAY), read_fleet(warehouse)
    )


def daily_health_history(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None, days: int = 30
) -> DataFrame:
    """Compute each city's daily health score, rank and day-over-day change."""
    warehouse = Warehouse.open(spark, data_dir)
    first_day, last_day = last_complete_days(as_of, days)
    time_range = {
        "since": start_of_day(first_day),
        "until": start_of_day(last_day) + DAY,
    }
    return cities.compute_health_history(
        *map(warehouse.read, (CITY, SENSOR, SENSOR_TYPE)),
        readings=warehouse.read(READING, **time_range),
        alerts=warehouse.read(ALERT, **time_range),
        first_day=first_day,
        last_day=last_day,
    )


def traffic_heatmap(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = None,
    days: int = 30,
    type_code: str = "TRAFFIC",
) -> DataFrame:
    """Aggregate each city's traffic by day of week and hour, and flag the peak periods."""
    warehouse = Warehouse.open(spark, data_dir)
    since = clock(as_of) - days * DAY
    return trends.build_traffic_heatmap(
        warehouse.read(READING, since=since), read_fleet(warehouse), type_code
    )


def hourly_trend_by_clock(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None, days: int = 30
) -> DataFrame:
    """Build a gap-filled hourly series per city and type, with a time-based rolling mean and day-over-day change."""
    warehouse = Warehouse.open(spark, data_dir)
    as_of = clock(as_of)
    period_readings = warehouse.read(READING, since=as_of - days * DAY, until=as_of)
    return trends.compute_gap_filled_hourly_trend(
        period_readings, warehouse.read(SENSOR)
    )


def traffic_air_correlation(
    spark: SparkSession, data_dir: str, *, max_lag_hours: int = 3
) -> DataFrame:
    """Compute the lagged correlation between traffic and subsequent air quality in each city."""
    warehouse = Warehouse.open(spark, data_dir)
    return trends.compute_traffic_air_correlation(
        *map(warehouse.read, (READING, SENSOR, SENSOR_TYPE)), max_lag_hours
    )


def sla_compliance(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None, days: int = 30
) -> DataFrame:
    """Report alert resolution times per city and alert type."""
    warehouse = Warehouse.open(spark, data_dir)
    recent_alerts = warehouse.read(ALERT, since=clock(as_of) - days * DAY)
    return alerts.sla_compliance(
        recent_alerts, *map(warehouse.read, (SENSOR, CITY, ALERT_TYPE))
    )


def alert_reading_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each alert with the preceding reading and its sensor's statistics for the previous 24 hours."""
    warehouse = Warehouse.open(spark, data_dir)
    return alerts.alert_reading_context(warehouse.read(ALERT), warehouse.read(READING))


def open_alert_backlog(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None, days: int = 30
) -> DataFrame:
    """Count the open and overdue alerts per city at each hour."""
    warehouse = Warehouse.open(spark, data_dir)
    as_of = clock(as_of)
    return alerts.open_alert_backlog(
        warehouse.read(ALERT), warehouse.read(SENSOR), as_of - days * DAY, as_of
    )


def approx_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles per city and sensor type, for use in setting thresholds."""
    warehouse = Warehouse.open(spark, data_dir)
    return sketches.estimate_value_percentiles(
        warehouse.read(READING), warehouse.read(SENSOR)
    )


def approx_reporting_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of reporting sensors per type for each day and its trailing week."""
    warehouse = Warehouse.open(spark, data_dir)
    return sketches.estimate_reporting_sensors(
        warehouse.read(READING), warehouse.read(SENSOR)
    )
