"""Jobs that run a streaming query and return the table it maintains.

``inbox`` is a landing directory for new files, with one ``<table>.parquet`` subdirectory per input.
If it is omitted, the job streams the warehouse's exported history, which can be done once as an initial backfill.
A query stops after processing all available data, and a later call resumes it. If ``every_seconds`` is set, the
query polls the inbox at that trigger interval until it is stopped.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from streetgauge.jobs.common import clock
from streetgauge.operators.ingest import QUEUE, filter_first_attempts
from streetgauge.operators.status import with_status
from streetgauge.sources.schemas import (
    ALERT,
    EVENT,
    INGEST_LOG,
    QUEUE_MESSAGE,
    READING,
    SENSOR,
    SNAPSHOT,
    Layout,
)
from streetgauge.sources.warehouse import Warehouse
from streetgauge.streaming import live_tables, offline, queue, recovery, storms
from streetgauge.streaming.runtime import (
    HISTORY_INPUT,
    Feed,
    replay,
    read_parquet_stream,
)

# Number of batches for replaying history to a stream that needs time order. More batches lose less work on failure.
REPLAY_STEPS = 2


def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str | None = None,
    every_seconds: float | None = None,
    steps: int = REPLAY_STEPS,
) -> DataFrame:
    """Consume the queue into readings, alerts, dead letters and snapshots, and return each delivery's outcome."""
    warehouse = Warehouse.open(spark, data_dir)
    if inbox:
        _run_stream(
            queue.start_ingest, warehouse, [QUEUE_MESSAGE], inbox, every_seconds
        )
    else:
        replay(
            queue.start_ingest,
            warehouse,
            steps,
            enqueued_at=warehouse.read(QUEUE_MESSAGE),
        )
    is_accepted = col("outcome") == "accepted"
    return (
        filter_first_attempts(warehouse.read(INGEST_LOG), QUEUE)
        .withColumns(
            {
                name: when(is_accepted, col(name))
                for name in ("reading_value", "reading_at")
            }
        )
        .withColumnRenamed("source_id", "message_id")
        .select(
            "message_id",
            "outcome",
            "sensor_id",
            "reading_value",
            "reading_at",
            "is_anomaly",
            "threshold_value",
        )
    )


def stream_unique_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str | None = None,
    every_seconds: float | None = None,
) -> DataFrame:
    """Deduplicate queue messages and write each one to the bronze layer exactly once."""
    warehouse = Warehouse.open(spark, data_dir)
    _run_stream(
        queue.start_unique_messages, warehouse, [QUEUE_MESSAGE], inbox, every_seconds
    )
    return warehouse.read(queue.UNIQUE_MESSAGE)


def stream_critical_events(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str | None = None,
    every_seconds: float | None = None,
) -> DataFrame:
    """Record every event that exceeds its sensor's critical threshold."""
    warehouse = Warehouse.open(spark, data_dir)
    _run_stream(queue.start_critical_events, warehouse, [EVENT], inbox, every_seconds)
    return warehouse.read(queue.CRITICAL_EVENT)


def stream_hourly_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str | None = None,
    every_seconds: float | None = None,
) -> DataFrame:
    """Incrementally update the hourly snapshots from incoming readings, including late-arriving data."""
    warehouse = Warehouse.open(spark, data_dir)
    table = warehouse.table(SNAPSHOT)
    if not (
        inbox
        or table.has(HISTORY_INPUT.batch(live_tables.SNAPSHOT_STREAM))
        or table.read().isEmpty()
    ):
        raise ValueError(
            "The snapshots already count the history, and streaming it would count it twice."
        )
    _run_stream(
        live_tables.start_hourly_snapshot, warehouse, [READING], inbox, every_seconds
    )
    return warehouse.read(SNAPSHOT).drop("snapshot_id", "computed_at", "value_sum")


def stream_sensor_status(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str | None = None,
    every_seconds: float | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Maintain the latest reading per sensor and return the resulting status board at ``as_of``."""
    warehouse = Warehouse.open(spark, data_dir)
    _run_stream(
        live_tables.start_latest_readings, warehouse, [READING], inbox, every_seconds
    )
    latest_readings = live_tables.read_latest_readings(warehouse)
    status_board = with_status(
        warehouse.read(SENSOR), latest_readings, warehouse.read(ALERT), clock(as_of)
    )
    return status_board.select(
        "sensor_id",
        "latest_reading_id",
        "latest_value",
        "last_reading_at",
        "active_alerts",
        "sensor_status",
    )


def stream_city_health(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str | None = None,
    every_seconds: float | None = None,
) -> DataFrame:
    """Maintain each city's health score over a 24-hour sliding window with a one-hour slide."""
    warehouse = Warehouse.open(spark, data_dir)
    _run_stream(
        live_tables.start_city_health, warehouse, [READING, ALERT], inbox, every_seconds
    )
    return warehouse.read(live_tables.CITY_HEALTH)


def stream_offline_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str | None = None,
    every_seconds: float | None = None,
    steps: int = REPLAY_STEPS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Raise and close an alert for each outage of an active sensor. A replay advances event time up to ``as_of``."""
    warehouse = Warehouse.open(spark, data_dir)
    as_of = clock(as_of)
    if inbox:
        _run_stream(
            offline.start_offline_alerts, warehouse, [READING], inbox, every_seconds
        )
    else:
        history = warehouse.read(READING, until=as_of + datetime.resolution).select(
            "sensor_id", "reading_at"
        )
        replay(offline.start_offline_alerts, warehouse, steps, reading_at=history)
        offline.advance_clock(warehouse, as_of)
    return offline.read_offline_alerts(warehouse)


def stream_alert_storms(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str | None = None,
    every_seconds: float | None = None,
    steps: int = REPLAY_STEPS,
) -> DataFrame:
    """Detect bursts of alerts within a city so that they can be handled together."""
    warehouse = Warehouse.open(spark, data_dir)
    if inbox:
        _run_stream(storms.start_alert_storms, warehouse, [ALERT], inbox, every_seconds)
    else:
        replay(
            storms.start_alert_storms,
            warehouse,
            steps,
            alert_raised_at=warehouse.read(ALERT).drop("notes"),
        )
    return storms.read_storms(warehouse)


def stream_alert_recovery(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str | None = None,
    every_seconds: float | None = None,
    steps: int = REPLAY_STEPS,
) -> DataFrame:
    """Determine whether each alert's sensor returned to normal within two hours."""
    warehouse = Warehouse.open(spark, data_dir)
    if inbox:
        _run_stream(
            recovery.start_alert_recovery,
            warehouse,
            [ALERT, READING],
            inbox,
            every_seconds,
        )
    else:
        alerts = warehouse.read(ALERT).drop("notes")
        readings = warehouse.read(READING).drop("raw_payload")
        replay(
            recovery.start_alert_recovery,
            warehouse,
            steps,
            alert_raised_at=alerts,
            reading_at=readings,
        )
    return recovery.read_recoveries(warehouse)


def _run_stream(
    start: Callable[..., StreamingQuery],
    warehouse: Warehouse,
    table_specs: list[Layout],
    inbox: str | None,
    every_seconds: float | None,
) -> None:
    start(
        *_read_input_streams(warehouse, table_specs, inbox),
        warehouse,
        _build_feed(inbox, every_seconds),
    ).awaitTermination()


def _read_input_streams(
    warehouse: Warehouse, table_specs: list[Layout], inbox: str | None
) -> list[DataFrame]:
    paths = [
        f"{inbox}/{spec.name}.parquet" if inbox else warehouse.exports.get(spec.name)
        for spec in table_specs
    ]
    if None in paths:
        raise ValueError(
            "This warehouse has no exported history to stream. Name an inbox."
        )
    return [
        read_parquet_stream(warehouse.spark, path, spec)
        for path, spec in zip(paths, table_specs, strict=True)
    ]


def _build_feed(inbox: str | None, every_seconds: float | None) -> Feed:
    return (
        Feed("inbox", every_seconds and timedelta(seconds=every_seconds))
        if inbox
        else HISTORY_INPUT
    )
