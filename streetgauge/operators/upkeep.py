"""Table maintenance: appends with column defaults, retention, archiving and deduplication."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from streetgauge.functions.clock import timestamp_lit, utc_date
from streetgauge.functions.decimals import MEASUREMENT_TYPE
from streetgauge.functions.text import normalize_code
from streetgauge.operators.fleet import build_sensor_code_lookup
from streetgauge.plans.joins import skew_join
from streetgauge.plans.staging import materialize
from streetgauge.sources.schemas import (
    EVENT,
    READING,
    READING_MARK,
    SENSOR,
    UNUSABLE_EVENT,
)
from streetgauge.sources.table import Batch, Table
from streetgauge.sources.warehouse import Warehouse

RETENTION_DAYS = 30

# Default values for boolean columns, and the timestamp columns that default to the write time.
DEFAULT_FLAGS = {"is_active": True, "is_anomaly": False, "is_resolved": False}
DEFAULT_TIMESTAMP_COLUMNS = (
    "created_at",
    "updated_at",
    "reading_at",
    "alert_raised_at",
)


def append_rows(
    table: Table, df: DataFrame, as_of: datetime, batch: Batch | None = None
) -> None:
    """Append rows with SQL INSERT semantics.

    Missing ids are generated, missing flags and timestamps get their defaults, and other missing columns are null.
    """
    if table.has(batch):
        return
    defaults = {name: lit(value) for name, value in DEFAULT_FLAGS.items()}
    defaults |= dict.fromkeys(DEFAULT_TIMESTAMP_COLUMNS, timestamp_lit(as_of))
    df = table.layout.conform(
        df.unionByName(table.layout.empty(table.spark), allowMissingColumns=True)
    )
    df = df.withColumns(
        {
            name: coalesce(name, defaults[name])
            for name in df.columns
            if name in defaults
        }
    )
    table.append(table.with_new_ids(df) if table.layout.id_column else df, batch)


def delete_expired_rows(table: Table, cutoff: datetime) -> None:
    """Delete rows older than ``cutoff``. Earlier partitions are dropped, and only the cutoff date's is rewritten."""
    partition_dates = table.days_of(table.read(until=cutoff))
    if partition_dates:
        table.replace(
            table.read(since=cutoff, days=partition_dates), days=partition_dates
        )


def build_retention_report(
    events_before: DataFrame, events_after: DataFrame
) -> DataFrame:
    """Count expired and retained events per date by comparing the table before and after a retention run."""
    event_date = utc_date("event_at").alias("event_date")
    retained_stats = events_after.groupBy(event_date).agg(
        count("*").alias("kept_count"), F.min("event_at").alias("oldest_kept_at")
    )
    return (
        events_before.groupBy(event_date)
        .count()
        .join(retained_stats, "event_date", "left")
        .fillna(0, ["kept_count"])
        .selectExpr(
            "event_date",
            "count - kept_count AS expired_count",
            "kept_count",
            "oldest_kept_at",
        )
    )


def archive_cold_events(
    warehouse: Warehouse, cutoff: datetime, as_of: datetime
) -> DataFrame:
    """Move events older than ``cutoff`` into the reading table, and return each event with its outcome.

    The outcome is ``unusable`` if the sensor is unknown or the value cannot be stored, and ``present`` if the
    sensor already has a reading at that timestamp. Of the remaining events, the first per sensor and timestamp is
    ``moved`` and its duplicates are ``repeat``. Source events are deleted last, so a retry after a partial run
    reports the events it already archived as ``present``.
    """
    event_table = warehouse.table(EVENT)
    reading_table = warehouse.table(READING)
    cold_events = event_table.read(until=cutoff).withColumns(
        {
            "code_key": normalize_code("metadata.sensor_code"),
            "reading_value": col("event_value").try_cast(MEASUREMENT_TYPE),
        }
    )
    reject_reason = when(col("sensor_id").isNull(), "unknown_sensor").when(
        col("reading_value").isNull(), "no_value"
    )
    # Retried inserts produce exact duplicates, so a generated row id is needed to distinguish them.
    cold_events = materialize(
        skew_join(
            cold_events,
            build_sensor_code_lookup(warehouse.read(SENSOR)),
            "code_key",
            "left",
        ).withColumns(
            {"reason": reject_reason, "row_id": monotonically_increasing_id()}
        )
    )

    dedup_keys = ["sensor_id", "event_at"]
    sort_key = struct("event_id", "event_value", "row_id").alias("claim")
    candidates = cold_events.filter("reason IS NULL").select(*dedup_keys, sort_key)
    stored_readings = reading_table.read(
        until=cutoff, days=event_table.days_of(cold_events)
    )
    stored_keys = stored_readings.select(
        "sensor_id", col("reading_at").alias("event_at")
    )
    dedup_lookup = (
        candidates.unionByName(stored_keys, allowMissingColumns=True)
        .groupBy(*dedup_keys)
        .agg(
            F.min("claim")["row_id"].alias("first_row"),
            bool_or(col("claim").isNull()).alias("is_stored"),
        )
        .filter("first_row IS NOT NULL")
    )
    outcome = (
        when(col("reason").isNotNull(), "unusable")
        .when(col("is_stored"), "present")
        .when(col("row_id") == col("first_row"), "moved")
        .otherwise("repeat")
    )
    classified_events = materialize(
        skew_join(cold_events, dedup_lookup, dedup_keys, "left").select(
            "event_id",
            "event_at",
            "event_value",
            "sensor_id",
            outcome.alias("outcome"),
            "reading_value",
            "is_anomaly",
        )
    )

    batch = Batch.of(
        "archive", cold_events.select("event_id", "event_at", "event_value")
    )
    new_readings = classified_events.filter(
        col("outcome") == "moved"
    ).withColumnRenamed("event_at", "reading_at")
    append_rows(reading_table, new_readings, as_of)
    warehouse.table(UNUSABLE_EVENT).append(
        cold_events.filter("reason IS NOT NULL"), batch
    )
    delete_expired_rows(event_table, cutoff)
    return classified_events.drop("reading_value", "is_anomaly")


def deduplicate_reading_table(warehouse: Warehouse) -> DataFrame:
    """Deduplicate the reading table in place by sensor, timestamp and value, keeping the lowest id.

    Returns the rewritten table with ``copy_count``, the number of copies before deduplication, and
    ``has_conflict``, true if the sensor has a different value at the same timestamp. These two columns are
    stored in a separate table.
    """
    reading_table = warehouse.table(READING)
    mark_table = warehouse.table(READING_MARK)
    readings = reading_table.read()
    sensor_time_keys = ["sensor_id", "reading_at"]
    dedup_keys = [*sensor_time_keys, "reading_value"]

    # Nearly all (sensor, timestamp) keys are unique. Finding the duplicates first keeps payloads out of the groupBy.
    duplicated_timestamps = materialize(
        readings.groupBy(*sensor_time_keys)
        .agg(
            count("*").alias("count"),
            (F.min("reading_value") < F.max("reading_value")).alias("has_conflict"),
        )
        .filter("count > 1")
        .drop("count")
    )
    # Grouping by a struct forces a separate shuffle for the aggregate. If it reused the join's partitioning,
    # Spark would not split join partitions that are skewed by a heavily duplicated key.
    duplicate_groups = materialize(
        readings.join(duplicated_timestamps, sensor_time_keys)
        .groupBy(struct(*dedup_keys, "has_conflict").alias("copies"))
        .agg(F.min("reading_id").alias("kept_id"), count("*").alias("copy_count"))
        .select("copies.*", "kept_id", "copy_count")
    )
    deduplicated = readings.join(duplicate_groups, dedup_keys, "left").filter(
        "kept_id IS NULL OR kept_id = reading_id"
    )
    mark_table.replace(duplicate_groups.withColumnRenamed("kept_id", "reading_id"))
    reading_table.replace(deduplicated)
    return (
        reading_table.read()
        .join(mark_table.read(), "reading_id", "left")
        .fillna({"copy_count": 1, "has_conflict": False})
    )
