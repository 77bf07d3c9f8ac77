"""Ingest raw device input into the reading, alert and dead-letter tables.

Queue messages and gateway payloads are normalized to a common schema (arrivals) and then share one pipeline.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal
from functools import partial, reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from streetgauge.functions.clock import timestamp_lit, utc_date
from streetgauge.functions.decimals import MAX_MEASUREMENT
from streetgauge.functions.text import normalize_code
from streetgauge.operators.anomalies import (
    ReadingBounds,
    to_alerts,
    get_baseline_days,
    flag_anomalies,
    with_alert_columns,
)
from streetgauge.operators.fleet import build_sensor_code_lookup
from streetgauge.operators.upkeep import append_rows
from streetgauge.plans.concurrency import run_concurrently
from streetgauge.plans.joins import skew_join
from streetgauge.plans.pushdown import build_range_predicate
from streetgauge.plans.staging import materialize
from streetgauge.sources.changes import record_changes
from streetgauge.sources.deliveries import split_new_and_existing
from streetgauge.sources.messages import parse_messages, parse_payloads
from streetgauge.sources.schemas import (
    ALERT,
    ALERT_TYPE,
    BRONZE_MESSAGE,
    BRONZE_PAYLOAD,
    DEAD_LETTER,
    INGEST_LOG,
    READING,
    SENSOR,
    SENSOR_TOUCH,
    Layout,
)
from streetgauge.sources.table import Batch
from streetgauge.sources.warehouse import Warehouse

# "event" uses the device timestamp, falling back to arrival time. "arrival" ignores device timestamps.
TimeBasis = Literal["event", "arrival"]

# Batch jobs use these two sources, each with its own batch number sequence. Each stream has a separate sequence.
_LOADS, _RETRIES = "load", "retry"
_LOG_DERIVED_TABLES = (READING, ALERT, DEAD_LETTER, SENSOR_TOUCH)


def queue_arrivals(messages: DataFrame, time_basis: TimeBasis = "event") -> DataFrame:
    """Parse queue messages into one arrival per delivery, with outcome ``ok``, ``dropped`` or ``malformed``."""
    return parse_messages(messages).select(
        lit("queue").alias("source"),
        col("message_id").alias("source_id"),
        lit(None).cast("int").alias("element_index"),
        col("enqueued_at").alias("arrived_at"),
        "outcome",
        when(col("outcome") == "malformed", "malformed").alias("reason"),
        "sensor_code",
        "reading_value",
        _reading_time(time_basis, col("enqueued_at")).alias("reading_at"),
        col("body").alias("raw_payload"),
    )


def gateway_arrivals(payloads: DataFrame, time_basis: TimeBasis = "event") -> DataFrame:
    """Return one ``ok`` or ``skipped`` arrival per element, and one ``malformed`` arrival per rejected payload."""
    skip_reason = when(col("sensor_code").isNull(), "no_code").when(
        col("reading_value").isNull(), "no_value"
    )
    is_malformed = col("refusal").isNotNull()
    arrival_time = col("received_at")
    if time_basis == "arrival":
        # Offset each element by a microsecond so later elements of a payload are scored against earlier ones.
        arrival_time = timestamp_micros(
            unix_micros(arrival_time) + col("element_index")
        )
    return parse_payloads(payloads).select(
        lit("gateway").alias("source"),
        col("payload_id").alias("source_id"),
        "element_index",
        col("received_at").alias("arrived_at"),
        when(is_malformed, "malformed")
        .when(skip_reason.isNotNull(), "skipped")
        .otherwise("ok")
        .alias("outcome"),
        coalesce("refusal", skip_reason).alias("reason"),
        "sensor_code",
        "reading_value",
        _reading_time(time_basis, arrival_time).alias("reading_at"),
        "raw_payload",
    )


@dataclass(frozen=True)
class IngestChannel:
    """An input channel, defined by its ``source`` name in the ingest log, its bronze table and its parser."""

    name: str
    bronze: Layout
    arrivals: Callable[[DataFrame, TimeBasis], DataFrame]

    @property
    def key(self) -> list[str]:
        """The columns that identify a delivery: its id and arrival time."""
        return list(self.bronze.types)[:2]


QUEUE = IngestChannel("queue", BRONZE_MESSAGE, queue_arrivals)
GATEWAY = IngestChannel("gateway", BRONZE_PAYLOAD, gateway_arrivals)


def validate_sensors(arrivals: DataFrame, sensors: DataFrame) -> DataFrame:
    """Mark each ``ok`` arrival as ``accepted``, with its ``sensor_id``, or ``rejected``, with a reason."""
    code_lookup = build_sensor_code_lookup(sensors).toDF(
        "code_key", "any_sensor_id", "sensor_id"
    )
    is_ok = col("outcome") == "ok"
    is_rejected = is_ok & col("sensor_id").isNull()
    rejection_reason = when(col("any_sensor_id").isNull(), "unknown_sensor").otherwise(
        "inactive_sensor"
    )
    return (
        skew_join(
            arrivals.withColumn("code_key", when(is_ok, normalize_code("sensor_code"))),
            code_lookup,
            "code_key",
            "left",
        )
        .withColumns(
            {
                "outcome": when(is_rejected, "rejected")
                .when(is_ok, "accepted")
                .otherwise(col("outcome")),
                "reason": when(is_rejected, rejection_reason).otherwise(col("reason")),
            }
        )
        .drop("code_key", "any_sensor_id")
    )


def update_sensor_timestamps(
    sensors: DataFrame, accepted: DataFrame, as_of: datetime
) -> DataFrame:
    """Return ``sensors`` with ``updated_at`` set to ``as_of`` for every sensor in ``accepted``."""
    return (
        sensors.join(_build_sensor_updates(accepted, as_of), "sensor_id", "left")
        .withColumn("updated_at", coalesce("touched_at", "updated_at"))
        .drop("touched_at")
    )


def filter_accepted(entries: DataFrame) -> DataFrame:
    return entries.filter(col("outcome") == "accepted")


def ingest_batch(
    warehouse: Warehouse,
    arrivals: DataFrame,
    batch: Batch,
    as_of: datetime,
    threshold: Decimal | None = None,
    score: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Validate, score and store one batch of arrivals, and return its ingest log entries.

    The ingest log is a write-ahead log: outcomes, ids and anomaly flags are written there first, then applied
    to the readings, alerts, dead letters and sensors, each at most once per batch. An interrupted run can therefore
    be recovered from the log, and a batch is never scored against its own stored readings. Callers that maintain
    aggregates of the history can pass ``score`` to override ``score_against_stored``.
    """
    log = warehouse.table(INGEST_LOG)
    if not log.has(batch):
        entries = _build_log_entries(
            warehouse,
            arrivals,
            threshold,
            score or partial(score_against_stored, warehouse),
        )
        log.append(entries.withColumn("is_retry", lit(batch.source == _RETRIES)), batch)
    return _apply_log_entries(warehouse, batch, as_of)


def score_against_stored(
    warehouse: Warehouse, accepted: DataFrame, extent: ReadingBounds | None = None
) -> DataFrame:
    """Run ``flag_anomalies`` against stored history, pruned to the days and sensors the new readings need."""
    readings = warehouse.table(READING)
    extent = extent or ReadingBounds.of(accepted)
    days = readings.days_of(get_baseline_days(extent.sensor_days), col("day"))
    history = readings.read(days=days).filter(
        build_range_predicate(extent.sensor_days, "sensor_id")
    )
    return flag_anomalies(accepted, history, extent=extent)


def write_to_bronze(
    warehouse: Warehouse, channel: IngestChannel, deliveries: DataFrame
) -> DataFrame:
    """Append new deliveries to the channel's bronze table, and return the stored rows for all input deliveries."""
    bronze = warehouse.table(channel.bronze)
    existing = channel.bronze.empty(warehouse.spark)
    batch = bronze.next_batch(_LOADS)
    if bronze.version:
        deliveries, existing = split_new_and_existing(
            deliveries, bronze.read(days=bronze.days_of(deliveries)), channel.key
        )
    bronze.append(deliveries, batch)
    return bronze.read_batch(batch).unionByName(existing)


def load(
    warehouse: Warehouse,
    backlogs: Mapping[IngestChannel, DataFrame],
    as_of: datetime,
    time_basis: TimeBasis = "event",
    threshold: Decimal | None = None,
) -> DataFrame:
    """Ingest the deliveries not yet logged as one batch, and return the log entries for all input deliveries.

    The load is idempotent, so a backlog can be reloaded after a failure or after it has grown.
    """
    _recover_interrupted_batches(warehouse, as_of)
    log = warehouse.table(INGEST_LOG)
    arrivals = []
    existing_entries = []
    for channel, deliveries in backlogs.items():
        if log.version:
            logged = filter_first_attempts(
                log.read(days=log.days_of(deliveries, utc_date(channel.key[1]))),
                channel,
            )
            logged = logged.withColumns(
                dict(
                    zip(channel.key, map(col, ("source_id", "arrived_at")), strict=True)
                )
            )
            deliveries, existing = split_new_and_existing(
                deliveries, logged, channel.key, zeroifnull("element_index") == 0
            )
            existing_entries.append(INGEST_LOG.conform(existing))
        arrivals.append(channel.arrivals(deliveries, time_basis))
    new_entries = ingest_batch(
        warehouse,
        reduce(DataFrame.unionByName, arrivals),
        log.next_batch(_LOADS),
        as_of,
        threshold,
    )
    return reduce(DataFrame.union, existing_entries, new_entries)


def filter_first_attempts(entries: DataFrame, channel: IngestChannel) -> DataFrame:
    """Return a channel's log entries, excluding retries."""
    return entries.filter(
        (col("source") == channel.name) & ~col("is_retry").eqNullSafe(True)
    )


def retry_dead_letters(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Reprocess dead letters whose sensor has since been added or reactivated, and return their log entries.

    Retried rows keep their original reading time. Removing them from the dead-letter table is part of their batch,
    so any interrupted retry is recovered first and its entries are included in the result.
    """
    recovered = _recover_interrupted_batches(warehouse, as_of).filter("is_retry")
    retryable = warehouse.read(DEAD_LETTER).filter(
        col("reason").isin("unknown_sensor", "inactive_sensor")
    )
    arrivals = retryable.withColumns(
        {"outcome": lit("ok"), "reason": lit(None).cast("string")}
    )
    valid = filter_accepted(
        validate_sensors(arrivals, warehouse.read(SENSOR))
    ).withColumn("outcome", lit("ok"))
    batch = warehouse.table(INGEST_LOG).next_batch(_RETRIES)
    return recovered.union(
        ingest_batch(warehouse, valid.drop("sensor_id"), batch, as_of)
    )


def build_payload_receipts(
    payloads: DataFrame, entries: DataFrame, as_of: datetime
) -> DataFrame:
    """Aggregate ingest log entries into a status and outcome counts for each gateway payload."""
    outcome = col("outcome")
    count_conditions = {
        "success_count": outcome == "accepted",
        "failure_count": outcome == "rejected",
        "skipped_count": outcome == "skipped",
        "anomaly_count": col("is_anomaly"),
    }
    payload_counts = (
        entries.filter(col("source") == "gateway")
        .groupBy(
            col("source_id").alias("payload_id"),
            when(outcome == "malformed", col("reason")).alias("refusal"),
        )
        .agg(
            *[
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
    )
    status = coalesce(
        "refusal", when(col("failure_count") > 0, "partial").otherwise("ok")
    )
    return (
        payloads.join(payload_counts, "payload_id", "left")
        .fillna(0, list(count_conditions))
        .select(
            "payload_id",
            status.alias("status"),
            *count_conditions,
            timestamp_lit(as_of).alias("processed_at"),
        )
    )


def _reading_time(time_basis: TimeBasis, arrival_time: Column) -> Column:
    if time_basis not in ("event", "arrival"):
        raise ValueError(
            f"time_basis must be 'event' or 'arrival', not {time_basis!r}."
        )
    return (
        arrival_time if time_basis == "arrival" else coalesce("device_at", arrival_time)
    )


def _build_log_entries(
    warehouse: Warehouse,
    arrivals: DataFrame,
    threshold: Decimal | None,
    score: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Score only the measurement columns to avoid sorting raw payloads, then join the few anomalies back by id."""
    validated = warehouse.table(READING).with_new_ids(
        validate_sensors(arrivals, warehouse.read(SENSOR))
    )
    scored = score(
        filter_accepted(validated).select(
            "reading_id", "sensor_id", "reading_value", "reading_at"
        )
    )
    anomalies = with_alert_columns(
        scored.filter("is_anomaly"), warehouse.read(ALERT_TYPE), threshold
    )
    anomaly_flags = materialize(
        anomalies.select("reading_id", "is_anomaly", "threshold_value", "alert_type_id")
    )
    is_accepted = col("outcome") == "accepted"
    return validated.join(anomaly_flags, "reading_id", "left").withColumns(
        {
            "reading_id": when(is_accepted, col("reading_id")),
            "is_anomaly": when(is_accepted, col("is_anomaly").isNotNull()),
        }
    )


def _apply_log_entries(
    warehouse: Warehouse, batch: Batch, as_of: datetime
) -> DataFrame:
    entries = warehouse.table(INGEST_LOG).read_batch(batch)
    accepted = filter_accepted(entries)
    dead_letters = warehouse.table(DEAD_LETTER)

    def update_dead_letters() -> None:
        if batch.source != _RETRIES:
            dead_letters.append(entries.filter("reason IS NOT NULL"), batch)
        elif not dead_letters.has(batch):
            days = dead_letters.days_of(entries)
            origin_key = struct("source", "source_id", "element_index", "arrived_at")
            pending, retried = (
                df.withColumn("origin", origin_key)
                for df in (dead_letters.read(days=days), accepted)
            )
            dead_letters.replace(
                split_new_and_existing(pending, retried, ["origin"])[0],
                batch,
                days=days,
            )

    # A large mean plus three standard deviations can overflow the alert table's column. The log keeps the exact value.
    capped_threshold = least("threshold_value", lit(MAX_MEASUREMENT))
    alerts = to_alerts(accepted).withColumn("threshold_value", capped_threshold)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(READING).append(accepted, batch),
        lambda: append_rows(warehouse.table(ALERT), alerts, as_of, batch),
        update_dead_letters,
        lambda: record_changes(
            warehouse.table(SENSOR_TOUCH), _build_sensor_updates(accepted, as_of), batch
        ),
    )
    return entries


def _recover_interrupted_batches(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Replay load and retry batches that were logged but not fully applied, and return their entries."""
    log = warehouse.table(INGEST_LOG)
    recovered = INGEST_LOG.empty(warehouse.spark)
    for source in (_LOADS, _RETRIES):
        last_batch = Batch(source, log.next_batch(source).number - 1)
        if last_batch.number >= 0 and not all(
            warehouse.table(spec).has(last_batch) for spec in _LOG_DERIVED_TABLES
        ):
            recovered = recovered.union(
                _apply_log_entries(warehouse, last_batch, as_of)
            )
    return recovered


def _build_sensor_updates(accepted: DataFrame, as_of: datetime) -> DataFrame:
    return (
        accepted.select("sensor_id")
        .distinct()
        .withColumn("touched_at", timestamp_lit(as_of))
    )
