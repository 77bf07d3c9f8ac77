"""Detect when alerting sensors return to normal by joining independently ordered alert and reading streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from streetgauge.functions.clock import (
    from_micros,
    timestamp_lit,
    start_of_day,
    shift_timestamp,
)
from streetgauge.operators.alerts import RECOVERY_WINDOW, alert_recoveries
from streetgauge.operators.upkeep import delete_expired_rows
from streetgauge.plans.staging import checkpoint
from streetgauge.sources.schemas import Layout
from streetgauge.sources.table import Batch
from streetgauge.sources.warehouse import Warehouse
from streetgauge.streaming.runtime import Feed, start_foreach_batch

_SETTLED_ALERT = Layout(
    "alert_recovery",
    (
        "alert_id bigint",
        "sensor_id bigint",
        "alert_raised_at timestamp",
        "recovery_reading_id bigint",
        "recovered_at timestamp",
        "recovery_value decimal(18,4)",
    ),
)
# Alerts buffered until the reading stream catches up, each with its provisional match.
_PENDING_ALERT = Layout("waiting_alert", _SETTLED_ALERT.columns)
# Normal readings buffered until the alert stream catches up.
_EARLY_READING = Layout(
    "early_reading",
    (
        "sensor_id bigint",
        "reading_id bigint",
        "reading_at timestamp",
        "reading_value decimal(18,4)",
    ),
    day_column="reading_at",
)


def start_alert_recovery(
    alerts: DataFrame, readings: DataFrame, warehouse: Warehouse, feed: Feed
) -> StreamingQuery:
    """Match each alert to its recovery reading, buffering whichever stream is ahead until the other catches up."""
    alert_events = alerts.select(
        "sensor_id", col("alert_raised_at").alias("at"), "alert_id"
    )
    normal_readings = readings.filter("NOT is_anomaly").select(
        "sensor_id", col("reading_at").alias("at"), "reading_id", "reading_value"
    )
    events = alert_events.unionByName(normal_readings, allowMissingColumns=True)
    return start_foreach_batch(
        events,
        warehouse,
        "alert_recovery",
        lambda batch_df, batch: _match_recoveries(warehouse, batch_df, batch),
        feed,
    )


def read_recoveries(warehouse: Warehouse) -> DataFrame:
    """Return all finalized and pending alerts, each with its recovery reading if one has been found."""
    return (
        warehouse.read(_SETTLED_ALERT)
        .unionByName(warehouse.read(_PENDING_ALERT))
        .drop("alert_raised_at")
    )


def _match_recoveries(warehouse: Warehouse, events: DataFrame, batch: Batch) -> None:
    pending_alerts = warehouse.table(_PENDING_ALERT)
    reading_buffer = warehouse.table(_EARLY_READING)
    is_alert = col("alert_id").isNotNull()
    event_micros = unix_micros("at")
    time_bounds = events.agg(
        F.min(when(is_alert, event_micros)),
        F.max(when(is_alert, event_micros)),
        F.max(when(~is_alert, event_micros)),
    ).first()
    first_alert_at, last_alert_at, last_reading_at = (
        None if bound is None else from_micros(bound) for bound in time_bounds
    )

    alerts = events.filter(is_alert).withColumnRenamed("at", "alert_raised_at")
    readings = _EARLY_READING.conform(
        events.filter(~is_alert).withColumnRenamed("at", "reading_at")
    )
    provisional_matches = (
        pending_alerts.read()
        .select("sensor_id", "recovery_reading_id", "recovered_at", "recovery_value")
        .dropna()
    )
    candidates = readings.union(provisional_matches)
    if first_alert_at:
        candidates = candidates.union(
            reading_buffer.read(
                since=first_alert_at, until=last_alert_at + 2 * RECOVERY_WINDOW
            )
        )
    matches = checkpoint(
        alert_recoveries(
            alerts.unionByName(pending_alerts.read(), allowMissingColumns=True),
            candidates,
        )
    )

    # A match is final once the reading watermark passes it. Until then, a lower id with the same timestamp may arrive.
    reading_watermark = (
        timestamp_lit(last_reading_at)
        if last_reading_at
        else candidates.agg(F.max("reading_at")).scalar()
    )
    final_after = coalesce(
        "recovered_at", shift_timestamp("alert_raised_at", RECOVERY_WINDOW)
    )
    is_final = coalesce(reading_watermark > final_after, lit(False))

    # Write each table before the tables it depends on, so a retried batch still has its input state.
    warehouse.table(_SETTLED_ALERT).append(matches.filter(is_final), batch)
    pending_alerts.replace(matches.filter(~is_final), batch)
    reading_buffer.append(
        (
            readings.filter(col("reading_at") > timestamp_lit(last_alert_at))
            if last_alert_at
            else readings
        ),
        batch,
    )
    if last_alert_at:
        delete_expired_rows(reading_buffer, start_of_day(last_alert_at.date()))
