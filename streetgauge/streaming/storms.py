"""Detect alert storms by sessionizing each city's alerts. Alerts must arrive in event-time order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import StreamingQuery

from streetgauge.functions.clock import shift_timestamp, time_bucket_index
from streetgauge.plans.joins import skew_join
from streetgauge.plans.staging import checkpoint
from streetgauge.sources.schemas import ALERT_TYPE, SENSOR, Layout
from streetgauge.sources.table import Batch
from streetgauge.sources.warehouse import Warehouse
from streetgauge.streaming.runtime import Feed, start_foreach_batch

SESSION_GAP = timedelta(minutes=15)
MIN_STORM_ALERTS = 3

_BURST_COLUMNS = (
    "city_id bigint",
    "started_at timestamp",
    "ended_at timestamp",
    "alert_count bigint",
)
_ENDED_STORM = Layout(
    "alert_storm", (*_BURST_COLUMNS, "sensor_count bigint", "max_severity int")
)
# Each city's open session. One row per sensor gives an exact distinct sensor count without storing a set.
_OPEN_BURST = Layout(
    "open_burst", (*_BURST_COLUMNS, "sensor_id bigint", "max_severity int")
)


def start_alert_storms(
    alerts: DataFrame, warehouse: Warehouse, feed: Feed
) -> StreamingQuery:
    """Sessionize alerts by city, persisting open sessions between micro-batches."""
    return start_foreach_batch(
        alerts.select("sensor_id", "alert_type_id", "alert_raised_at"),
        warehouse,
        "alert_storms",
        lambda batch_df, batch: _sessionize_alerts(warehouse, batch_df, batch),
        feed,
    )


def read_storms(warehouse: Warehouse) -> DataFrame:
    """Return all alert storms detected so far, including those whose session is still open."""
    return warehouse.read(_ENDED_STORM).unionByName(
        _aggregate_storms(warehouse.read(_OPEN_BURST))
    )


def _sessionize_alerts(warehouse: Warehouse, alerts: DataFrame, batch: Batch) -> None:
    state = warehouse.table(_OPEN_BURST)
    # Alerts in the same SESSION_GAP-wide bucket always share a session, so the per-city window runs over buckets.
    time_bucket = time_bucket_index("alert_raised_at", SESSION_GAP).alias("slot")
    partial_aggregates = checkpoint(
        alerts.groupBy("sensor_id", "alert_type_id", time_bucket)
        .agg(
            F.min("alert_raised_at").alias("started_at"),
            F.max("alert_raised_at").alias("ended_at"),
            count("*").alias("alert_count"),
        )
        .join(warehouse.read(SENSOR), "sensor_id")
        .join(
            warehouse.read(ALERT_TYPE).withColumnRenamed("severity", "max_severity"),
            "alert_type_id",
        )
        .transform(_OPEN_BURST.conform)
        .unionByName(state.read())
        .withColumn("slot", time_bucket_index("started_at", SESSION_GAP))
    )
    city_window = Window.partitionBy("city_id").orderBy("slot")
    previous_end = F.max("ended_at").over(
        city_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = col("started_at") <= shift_timestamp(previous_end, SESSION_GAP)
    sessions = (
        partial_aggregates.groupBy("city_id", "slot")
        .agg(
            F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at")
        )
        .withColumn(
            "opening", when(continues_session, None).otherwise(col("started_at"))
        )
        .withColumn("started_at", F.max("opening").over(city_window))
        .select(
            "city_id",
            "slot",
            "started_at",
            F.max("ended_at")
            .over(Window.partitionBy("city_id", "started_at"))
            .alias("ended_at"),
            (
                col("started_at")
                == F.max("started_at").over(Window.partitionBy("city_id"))
            ).alias("is_open"),
        )
    )
    session_sensors = checkpoint(
        skew_join(
            partial_aggregates.drop("started_at", "ended_at"),
            sessions,
            ["city_id", "slot"],
        )
        .groupBy("city_id", "started_at", "ended_at", "is_open", "sensor_id")
        .agg(
            F.sum("alert_count").alias("alert_count"),
            F.max("max_severity").alias("max_severity"),
        )
    )
    warehouse.table(_ENDED_STORM).append(
        _aggregate_storms(session_sensors.filter("NOT is_open")), batch
    )
    # Write the state last, so a retried batch starts from the same state as its first attempt.
    state.replace(session_sensors.filter("is_open"), batch)


def _aggregate_storms(session_sensors: DataFrame) -> DataFrame:
    return (
        session_sensors.groupBy("city_id", "started_at", "ended_at")
        .agg(
            F.sum("alert_count").alias("alert_count"),
            count("*").alias("sensor_count"),
            F.max("max_severity").alias("max_severity"),
        )
        .filter(col("alert_count") >= MIN_STORM_ALERTS)
    )
