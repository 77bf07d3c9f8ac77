"""Streaming queries that consume device input: queue messages and event documents."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from streetgauge.functions.clock import utc_date
from streetgauge.operators.events import critical_events, critical_levels
from streetgauge.operators.ingest import (
    TimeBasis,
    ingest_batch,
    filter_accepted,
    queue_arrivals,
)
from streetgauge.plans.pushdown import build_range_predicate
from streetgauge.plans.staging import materialize
from streetgauge.sources.schemas import BRONZE_MESSAGE, REGISTRY, Layout
from streetgauge.sources.table import Batch
from streetgauge.sources.warehouse import Warehouse
from streetgauge.streaming.running_hours import IncrementalHourlyState
from streetgauge.streaming.runtime import Feed, start_foreach_batch

UNIQUE_MESSAGE = Layout(
    "bronze_unique_messages",
    ("message_id bigint", "enqueued_at timestamp", "arrival_date date", "body string"),
    day_column="enqueued_at",
    filed_on_arrival=True,
)

CRITICAL_EVENT = Layout(
    "critical_events",
    (
        "event_id bigint",
        "event_at timestamp",
        "sensor_code string",
        "event_value double",
        "registry_id bigint",
        "city_name string",
        "critical double",
    ),
    day_column="event_at",
)


def start_ingest(
    messages: DataFrame,
    warehouse: Warehouse,
    feed: Feed,
    time_basis: TimeBasis = "arrival",
) -> StreamingQuery:
    """Append queue messages to bronze, then validate, score and store their readings and refresh the affected rollups.

    Messages are scored against the stored readings. If they arrive in reading-time order, as they do when
    timestamped on arrival, the result is independent of micro-batch boundaries. Late readings are still
    scored and stored, but existing anomaly flags are not recomputed.
    ``IncrementalHourlyState`` keeps the cost of a batch from growing as the day's readings accumulate.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        now = datetime.now(UTC)
        bronze = warehouse.table(BRONZE_MESSAGE)
        state = IncrementalHourlyState(warehouse)
        bronze.append(batch_df, batch)
        entries = ingest_batch(
            warehouse,
            queue_arrivals(bronze.read_batch(batch), time_basis),
            batch,
            now,
            score=state.score,
        )
        state.add(filter_accepted(entries), now, batch)

    return start_foreach_batch(messages, warehouse, "ingest", process_batch, feed)


def start_unique_messages(
    messages: DataFrame, warehouse: Warehouse, feed: Feed
) -> StreamingQuery:
    """Append messages to the bronze table, deduplicating on ``message_id`` with no limit on lateness.

    A redelivery has the same arrival time as the original, so each batch scans only its own time range for duplicates.
    """
    bronze = warehouse.table(UNIQUE_MESSAGE)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        existing = bronze.read(days=bronze.days_of(batch_df))
        existing = existing.filter(
            build_range_predicate(batch_df, "enqueued_at")
            & build_range_predicate(batch_df, "message_id")
        )
        new_messages = batch_df.dropDuplicates(["message_id"]).join(
            existing, "message_id", "left_anti"
        )
        bronze.append(
            new_messages.withColumn("arrival_date", utc_date("enqueued_at")), batch
        )

    return start_foreach_batch(
        messages, warehouse, "unique_messages", process_batch, feed
    )


def start_critical_events(
    events: DataFrame, warehouse: Warehouse, feed: Feed
) -> StreamingQuery:
    """Append every event above its critical threshold to ``CRITICAL_EVENT``. Thresholds are read once at startup."""
    matches = critical_events(
        events, materialize(critical_levels(warehouse.read(REGISTRY)))
    )
    return start_foreach_batch(
        matches,
        warehouse,
        "critical_events",
        warehouse.table(CRITICAL_EVENT).append,
        feed,
    )
