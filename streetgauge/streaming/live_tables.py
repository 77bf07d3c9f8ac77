"""Streams that incrementally maintain summary tables. Input may arrive out of order."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from streetgauge.functions.clock import hour_start
from streetgauge.functions.health import health_score
from streetgauge.operators.cities import (
    HEALTH_COUNTS,
    build_health_signals,
    aggregate_health_totals,
    compute_rolling_health,
)
from streetgauge.operators.readings import latest_readings
from streetgauge.operators.rollups import increment_snapshots, build_hourly_snapshots
from streetgauge.plans.staging import checkpoint
from streetgauge.sources.changes import get_current_state, record_changes
from streetgauge.sources.schemas import SENSOR, SENSOR_TYPE, Layout
from streetgauge.sources.table import Batch
from streetgauge.sources.warehouse import Warehouse
from streetgauge.streaming.runtime import Feed, shuffles_sized_for, start_foreach_batch

SNAPSHOT_STREAM = "hourly_snapshot"

LATEST_READING = Layout(
    "latest_reading",
    (
        "sensor_id bigint",
        "last_reading_at timestamp",
        "latest_reading_id bigint",
        "latest_value decimal(18,4)",
        "latest_is_anomaly boolean",
    ),
    key=("sensor_id",),
)

CITY_HEALTH = Layout(
    "city_health",
    (
        "city_id bigint",
        "window_end timestamp",
        "reading_count bigint",
        "anomaly_penalty bigint",
        "open_alerts bigint",
        "health_score int",
    ),
    day_column="window_end",
    key=("city_id", "window_end"),
)


def start_hourly_snapshot(
    readings: DataFrame, warehouse: Warehouse, feed: Feed
) -> StreamingQuery:
    """Merge each reading into the snapshot for its event-time hour, however late it arrives.

    Updates are additive, so the input must exclude readings that a refresh has already counted.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        increment_snapshots(
            warehouse,
            build_hourly_snapshots(batch_df, warehouse.read(SENSOR)),
            datetime.now(UTC),
            batch,
        )

    return start_foreach_batch(
        readings.drop("raw_payload"), warehouse, SNAPSHOT_STREAM, process_batch, feed
    )


def start_latest_readings(
    readings: DataFrame, warehouse: Warehouse, feed: Feed
) -> StreamingQuery:
    """Maintain each sensor's latest reading for ``read_latest_readings``, writing only the sensors in each batch.

    The state is one row per sensor and does not grow over time, so it is kept in Spark's state store.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        # Spark commits state as rows are consumed, so evaluate them even if the table has already committed this batch.
        record_changes(warehouse.table(LATEST_READING), checkpoint(batch_df), batch)

    return start_foreach_batch(
        latest_readings(readings), warehouse, "latest_readings", process_batch, feed
    )


def read_latest_readings(warehouse: Warehouse) -> DataFrame:
    return get_current_state(warehouse.read(LATEST_READING), LATEST_READING)


def start_city_health(
    readings: DataFrame, alerts: DataFrame, warehouse: Warehouse, feed: Feed
) -> StreamingQuery:
    """Maintain each city's health score in ``CITY_HEALTH`` over 24-hour windows that slide hourly.

    Each micro-batch is pre-aggregated to one row per city and hour before it is expanded into windows.
    """
    merge_fns = {
        name: lambda old, new, name=name: old[name] + new[name]
        for name in HEALTH_COUNTS
    }
    merge_fns["health_score"] = lambda old, new: health_score(
        old.anomaly_penalty + new.anomaly_penalty, old.open_alerts + new.open_alerts
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with shuffles_sized_for(batch_df):
            hourly_totals = aggregate_health_totals(
                batch_df,
                warehouse.read(SENSOR),
                warehouse.read(SENSOR_TYPE),
                hour_start("at"),
            )
            rolling_health = checkpoint(compute_rolling_health(hourly_totals))
        warehouse.table(CITY_HEALTH).upsert(rolling_health, batch, merge_fns)

    signals = build_health_signals(readings, alerts, ~col("is_resolved"))
    return start_foreach_batch(signals, warehouse, "city_health", process_batch, feed)
