"""Current sensor health status and historical uptime."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    unix_micros,
    when,
)

from streetgauge.functions.clock import (
    DAY,
    SECOND,
    explode_date_range,
    micros,
    time_bucket_index,
    time_bucket_start,
    utc_date,
)
from streetgauge.functions.health import STALE_AFTER, classify_sensor_status
from streetgauge.functions.text import matches_code


def with_status(
    sensors: DataFrame,
    latest_readings: DataFrame,
    alerts: DataFrame,
    as_of: datetime,
    stale_after: timedelta = STALE_AFTER,
) -> DataFrame:
    """Add the ``latest_readings`` columns, ``active_alerts`` and ``sensor_status`` to every sensor."""
    open_alerts = (
        alerts.filter("NOT is_resolved")
        .groupBy("sensor_id")
        .agg(count("*").alias("active_alerts"))
    )
    return (
        sensors.join(latest_readings, "sensor_id", "left")
        .join(open_alerts, "sensor_id", "left")
        .fillna(0, ["active_alerts"])
        .withColumn("sensor_status", classify_sensor_status(as_of, stale_after))
    )


def sensor_status(
    fleet: DataFrame,
    latest_readings: DataFrame,
    alerts: DataFrame,
    as_of: datetime,
    stale_after: timedelta = STALE_AFTER,
) -> DataFrame:
    """Return every sensor, active or not, with its latest reading, open alert count and status."""
    return with_status(fleet, latest_readings, alerts, as_of, stale_after).select(
        "sensor_id",
        "sensor_code",
        "city_id",
        "city_name",
        "sensor_type",
        "unit",
        "latest_value",
        "last_reading_at",
        "latest_is_anomaly",
        "active_alerts",
        "sensor_status",
        "is_active",
    )


def filter_status_board(
    board: DataFrame, city_id: int | None = None, status: str | None = None
) -> DataFrame:
    """Return dashboard records sorted by city name and sensor code, optionally filtered by city and status."""
    if city_id is not None:
        board = board.filter(col("city_id") == city_id)
    if status is not None:
        board = board.filter(matches_code("sensor_status", status))
    return board.select(
        "sensor_id",
        "sensor_code",
        "city_name",
        "sensor_type",
        "unit",
        "latest_value",
        "last_reading_at",
        coalesce("latest_is_anomaly", lit(False)).alias("is_anomaly"),
        "active_alerts",
        col("sensor_status").alias("status"),
        "is_active",
    ).orderBy("city_name", "sensor_code", "sensor_id")


def compute_sensor_uptime(
    sensors: DataFrame,
    readings: DataFrame,
    start_date: date,
    end_date: date,
    stale_after: timedelta = STALE_AFTER,
) -> DataFrame:
    """Compute daily uptime per active sensor: how long its latest reading was no older than ``stale_after``.

    Time is split into buckets of that length. A reading covers the rest of its own bucket and the start of the
    next, so each bucket's coverage can be computed from two maxima without sorting the readings.
    """
    if DAY % stale_after:
        raise ValueError("stale_after must divide a day evenly.")
    bucket_micros = micros(stale_after)
    offset_micros = pmod(unix_micros("reading_at"), lit(bucket_micros))
    is_same_bucket = col("ahead") == 0
    bucket_coverage = (
        readings.withColumn("ahead", explode(array(lit(0), lit(1))))
        .groupBy(
            "sensor_id",
            (time_bucket_index("reading_at", stale_after) + col("ahead")).alias("slot"),
        )
        .agg(
            count_if(is_same_bucket).alias("reading_count"),
            F.max(when(is_same_bucket, 0).otherwise(offset_micros)).alias("from_start"),
            F.max(
                when(is_same_bucket, bucket_micros - offset_micros).otherwise(0)
            ).alias("until_end"),
        )
    )
    daily_coverage = bucket_coverage.groupBy(
        "sensor_id",
        utc_date(time_bucket_start(col("slot"), stale_after)).alias("report_date"),
    ).agg(
        F.sum("reading_count").alias("reading_count"),
        (
            F.sum(expr(f"least(from_start + until_end, {bucket_micros})"))
            / micros(SECOND)
        ).alias("fresh_seconds"),
    )
    return (
        sensors.filter("is_active")
        .select(
            "sensor_id", explode_date_range(start_date, end_date).alias("report_date")
        )
        .join(daily_coverage, ["sensor_id", "report_date"], "left")
        .fillna(0, ["reading_count", "fresh_seconds"])
        .withColumn("uptime_pct", 100 * col("fresh_seconds") / DAY.total_seconds())
    )
