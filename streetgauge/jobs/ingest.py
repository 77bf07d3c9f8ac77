"""Jobs that ingest pending device data and operator requests.

Input is read from the Parquet path ``source`` if given, otherwise from its table. Deliveries are identified by id and
arrival time, so loads are incremental: reloading a folder writes only the new records. A redelivery counts as new
when the input contains more copies of it than have already been ingested.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from streetgauge.jobs.common import clock
from streetgauge.operators import alerts, audit, ingest
from streetgauge.operators.ingest import (
    GATEWAY,
    QUEUE,
    TimeBasis,
    filter_accepted,
    queue_arrivals,
)
from streetgauge.operators.rollups import refresh_affected_rollups
from streetgauge.sources import messages
from streetgauge.sources.schemas import (
    BULK_PAYLOAD,
    QUEUE_MESSAGE,
    REGISTRY,
    RESOLVE_REQUEST,
    SENSOR,
    SNAPSHOT,
)
from streetgauge.sources.warehouse import Warehouse


def parse_messages(
    spark: SparkSession, data_dir: str, *, source: str | None = None
) -> DataFrame:
    """Parse each queue message into sensor code, value and device timestamp, or mark it dropped or malformed."""
    parsed = messages.parse_messages(
        Warehouse.open(spark, data_dir).pending(QUEUE_MESSAGE, source)
    )
    return parsed.select(
        "message_id", "outcome", "sensor_code", "reading_value", "device_at", "body"
    )


def parse_bulk_json(
    spark: SparkSession, data_dir: str, *, source: str | None = None
) -> DataFrame:
    """Parse gateway payloads into one typed row per element, with nulls for invalid values and timestamps."""
    parsed = messages.parse_payloads(
        Warehouse.open(spark, data_dir).pending(BULK_PAYLOAD, source)
    )
    return parsed.filter("refusal IS NULL").select(
        "payload_id", "element_index", "sensor_code", "reading_value", "device_at"
    )


def validate_sensors(
    spark: SparkSession, data_dir: str, *, source: str | None = None
) -> DataFrame:
    """Return the outcome that ingesting each queue message would have, without writing anything."""
    warehouse = Warehouse.open(spark, data_dir)
    arrivals = queue_arrivals(warehouse.pending(QUEUE_MESSAGE, source))
    return ingest.validate_sensors(arrivals, warehouse.read(SENSOR)).select(
        col("source_id").alias("message_id"),
        "sensor_code",
        "sensor_id",
        "outcome",
        "reason",
    )


def touch_sensors(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Set ``updated_at`` on sensors with an accepted queue message and return the sensor table."""
    warehouse = Warehouse.open(spark, data_dir)
    table = warehouse.table(SENSOR)
    sensors = warehouse.read(SENSOR)
    validated = ingest.validate_sensors(
        queue_arrivals(warehouse.pending(QUEUE_MESSAGE, source)), sensors
    )
    table.replace(
        ingest.update_sensor_timestamps(
            sensors, filter_accepted(validated), clock(as_of)
        )
    )
    return table.read().select("sensor_id", "sensor_code", "is_active", "updated_at")


def ingest_readings(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    as_of: datetime | None = None,
    time_basis: TimeBasis = "event",
    threshold: Decimal | None = None,
) -> DataFrame:
    """Ingest a backlog of queue messages as scored readings and alerts, and return the inserted readings."""
    warehouse = Warehouse.open(spark, data_dir)
    backlog = warehouse.pending(QUEUE_MESSAGE, source)
    log_entries = ingest.load(
        warehouse, {QUEUE: backlog}, clock(as_of), time_basis, threshold
    )
    return filter_accepted(log_entries).select(
        "reading_id",
        col("source_id").alias("message_id"),
        "sensor_id",
        "reading_value",
        "reading_at",
        "is_anomaly",
        col("alert_type_id").isNotNull().alias("alert_raised"),
    )


def bulk_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    as_of: datetime | None = None,
    time_basis: TimeBasis = "event",
) -> DataFrame:
    """Ingest the valid elements of the gateway payloads and return one receipt per payload."""
    warehouse = Warehouse.open(spark, data_dir)
    as_of = clock(as_of)
    payloads = warehouse.pending(BULK_PAYLOAD, source)
    log_entries = ingest.load(warehouse, {GATEWAY: payloads}, as_of, time_basis)
    return ingest.build_payload_receipts(payloads, log_entries, as_of)


def bronze_to_gold(
    spark: SparkSession,
    data_dir: str,
    *,
    queue_source: str | None = None,
    gateway_source: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Run the medallion pipeline for both inputs and return the hourly snapshots with new readings.

    Bronze holds the raw input, silver holds readings, alerts and dead letters, and gold holds the hourly and
    daily rollups. Each layer loads incrementally, so a restart resumes where the last run stopped.
    """
    warehouse = Warehouse.open(spark, data_dir)
    as_of = clock(as_of)
    bronze_inputs = {
        QUEUE: ingest.write_to_bronze(
            warehouse, QUEUE, warehouse.pending(QUEUE_MESSAGE, queue_source)
        ),
        GATEWAY: ingest.write_to_bronze(
            warehouse, GATEWAY, warehouse.pending(BULK_PAYLOAD, gateway_source)
        ),
    }
    return refresh_affected_rollups(
        warehouse, filter_accepted(ingest.load(warehouse, bronze_inputs, as_of)), as_of
    ).select(
        *SNAPSHOT.key,
        "new_readings",
        "avg_value",
        "min_value",
        "max_value",
        "reading_count",
        "alert_count",
    )


def retry_dead_letters(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Reprocess dead letters for sensors that have since been added or reactivated, and return the readings."""
    return ingest.retry_dead_letters(
        Warehouse.open(spark, data_dir), clock(as_of)
    ).select(
        "source",
        "source_id",
        "element_index",
        "sensor_id",
        "reading_value",
        "reading_at",
        "is_anomaly",
    )


def resolve_alerts(
    spark: SparkSession, data_dir: str, *, source: str | None = None
) -> DataFrame:
    """Apply operator requests to resolve alerts and return the outcome of each request."""
    warehouse = Warehouse.open(spark, data_dir)
    return alerts.resolve_alerts(warehouse, warehouse.pending(RESOLVE_REQUEST, source))


def dead_letter_triage(
    spark: SparkSession, data_dir: str, *, source: str | None = None
) -> DataFrame:
    """Group the queue messages that cannot be ingested by failure reason and sensor code."""
    warehouse = Warehouse.open(spark, data_dir)
    backlog = warehouse.pending(QUEUE_MESSAGE, source)
    return audit.classify_dead_letters(
        backlog, warehouse.read(SENSOR), warehouse.read(REGISTRY)
    )


def ingest_quality_report(
    spark: SparkSession, data_dir: str, *, source: str | None = None
) -> DataFrame:
    """Compute hourly data quality metrics for the message queue."""
    return audit.compute_ingest_quality(
        Warehouse.open(spark, data_dir).pending(QUEUE_MESSAGE, source)
    )
