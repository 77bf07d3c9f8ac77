"""Streaming alerts for offline sensors. Readings are expected in event-time order."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from streetgauge.functions.clock import (
    timestamp_lit,
    micros,
    shift_timestamp,
    time_bucket_index,
)
from streetgauge.functions.health import STALE_AFTER
from streetgauge.plans.pushdown import build_range_predicate
from streetgauge.plans.staging import materialize
from streetgauge.sources.changes import get_current_state, record_changes
from streetgauge.sources.schemas import READING, SENSOR, Layout
from streetgauge.sources.table import Batch
from streetgauge.sources.warehouse import Warehouse
from streetgauge.streaming.runtime import Feed, start_foreach_batch

OFFLINE_ALERT = Layout(
    "offline_alert",
    (
        "sensor_id bigint",
        "last_seen_at timestamp",
        "alert_raised_at timestamp",
        "back_at timestamp",
    ),
    day_column="last_seen_at",
    key=("sensor_id", "last_seen_at"),
)

LAST_SEEN = Layout(
    "sensor_last_seen",
    ("sensor_id bigint", "last_seen_at timestamp"),
    key=("sensor_id",),
)
_OFFLINE_CLOCK = Layout("offline_clock", ("micros bigint",))


def start_offline_alerts(
    readings: DataFrame, warehouse: Warehouse, feed: Feed
) -> StreamingQuery:
    """Write an ``OFFLINE_ALERT`` when an active sensor times out, and close it when the sensor reports again.

    Timeouts use the maximum event time across active sensors, so an alert needs no reading from its own sensor.
    """
    return start_foreach_batch(
        readings.select("sensor_id", "reading_at"),
        warehouse,
        "offline_alerts",
        lambda batch_df, batch: _track_offline_periods(warehouse, batch_df, batch),
        feed,
    )


def read_offline_alerts(warehouse: Warehouse) -> DataFrame:
    """Return one row per offline period. ``back_at`` is null while the sensor is still offline."""
    return get_current_state(warehouse.read(OFFLINE_ALERT), OFFLINE_ALERT)


def advance_clock(warehouse: Warehouse, now: datetime) -> None:
    """Raise the alerts due at ``now`` without waiting for a reading to advance event time. Stop the stream first."""
    _track_offline_periods(warehouse, READING.empty(warehouse.spark), None, now)


def _track_offline_periods(
    warehouse: Warehouse,
    readings: DataFrame,
    batch: Batch | None,
    now: datetime | None = None,
) -> None:
    """Update offline periods, processing only the sensors that reported or timed out since the last batch."""
    state_table = warehouse.table(LAST_SEEN)
    clock_table = warehouse.table(_OFFLINE_CLOCK)
    active_sensors = warehouse.read(SENSOR).filter("is_active")
    previous_state = LAST_SEEN.empty(warehouse.spark)
    if batch and state_table.version:
        reporting_sensors = materialize(readings.select("sensor_id").distinct())
        previous_state = get_current_state(
            state_table.read().filter(
                build_range_predicate(reporting_sensors, "sensor_id")
            ),
            LAST_SEEN,
        )
    # A bucket as long as the timeout cannot contain an offline period, so only its first and last readings matter.
    # This caps each sensor at 96 rows per day, regardless of its reporting frequency.
    buckets = (
        readings.groupBy(
            "sensor_id", time_bucket_index("reading_at", STALE_AFTER).alias("slot")
        )
        .agg(
            F.min("reading_at").alias("first_seen_at"),
            F.max("reading_at").alias("last_seen_at"),
        )
        .unionByName(previous_state, allowMissingColumns=True)
        .join(active_sensors, "sensor_id", "left_semi")
    )
    # The previous state row has a null slot and sorts first. Late readings older than that row are ignored.
    sensor_window = Window.partitionBy("sensor_id").orderBy("slot")
    previous_seen_at = F.max("last_seen_at").over(
        sensor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    timeout_at = shift_timestamp("last_seen_at", STALE_AFTER)
    # The remaining steps need only the closed offline periods and each sensor's latest reading.
    gaps = materialize(
        buckets.withColumn("seen_before", previous_seen_at)
        .filter("seen_before IS NULL OR seen_before < last_seen_at")
        .withColumn("back_at", lead("first_seen_at").over(sensor_window))
        .filter(
            (col("back_at") > timeout_at) | expr("back_at IS NULL AND slot IS NOT NULL")
        )
        .select("sensor_id", "last_seen_at", "back_at")
    )
    state_updates = materialize(LAST_SEEN.conform(gaps.filter("back_at IS NULL")))
    event_times = state_updates.select(
        unix_micros("last_seen_at").alias("micros")
    ).union(clock_table.read())
    new_clock = materialize(event_times.agg(F.max("micros").alias("micros")).dropna())

    # Skip sensors that had timed out by the previous batch, as they already have an alert.
    unexpired_state = state_table.read()
    if old_clock := clock_table.read().first():
        cutoff = timestamp_micros(lit(old_clock.micros - micros(STALE_AFTER)))
        unexpired_state = unexpired_state.filter(col("last_seen_at") >= cutoff)
    timeout_candidates = get_current_state(
        unexpired_state.union(state_updates), LAST_SEEN
    ).join(active_sensors, "sensor_id", "left_semi")

    as_of = timestamp_lit(now) if now else timestamp_micros(new_clock.scalar())
    timed_out_sensors = materialize(timeout_candidates.filter(as_of > timeout_at))
    offline_periods = gaps.filter("back_at IS NOT NULL").unionByName(
        timed_out_sensors, allowMissingColumns=True
    )
    # Write each table before the tables it is derived from, so a replayed batch still sees its original inputs.
    record_changes(
        warehouse.table(OFFLINE_ALERT),
        offline_periods.withColumn("alert_raised_at", timeout_at),
        batch,
    )
    if batch:
        record_changes(state_table, state_updates, batch)
        clock_table.replace(new_clock, batch)
