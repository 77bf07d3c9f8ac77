"""Jobs that load, audit and maintain the warehouse tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from streetgauge.functions.clock import DAY
from streetgauge.jobs import rollups
from streetgauge.jobs.common import clock
from streetgauge.operators import audit, loading, registration, registry, upkeep
from streetgauge.operators.upkeep import RETENTION_DAYS
from streetgauge.plans.staging import new_scratch_path
from streetgauge.sources.schemas import CITY, EVENT, REGISTRY, SENSOR, SENSOR_TYPE
from streetgauge.sources.warehouse import Warehouse


def load_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Load the relational tables into a new warehouse at ``target``, quarantining rows that violate a constraint.

    Also backfills the last 24 hours of snapshots. Returns the row count and sum of ids per table and outcome.
    If ``target`` is omitted, this is a dry run. To recover from a failure, rerun with the same target.
    """
    target_root = Warehouse(
        spark, target or new_scratch_path(spark, "warehouse"), {}
    ).reopenable_root()
    outcomes = loading.load_tables(
        Warehouse.open(spark, data_dir), Warehouse.open(spark, target_root)
    )
    rollups.backfill_snapshots(spark, target_root, as_of=as_of)
    return outcomes


def register_sensors(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Insert new registry devices into the sensor table, and reactivate, deactivate or relocate existing ones.

    Returns the outcome for each registry document along with its sensor's resulting state.
    """
    return registration.register_sensors(Warehouse.open(spark, data_dir), clock(as_of))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report primary key, unique, foreign key, not-null and range constraint violations in the relational tables."""
    warehouse = Warehouse.open(spark, data_dir)
    return audit.check_constraints(
        {rules.layout: warehouse.read(rules.layout) for rules in audit.CONSTRAINTS}
    )


def reconcile_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sensor codes with missing, duplicate or mismatched records across the sensor table and the registry."""
    warehouse = Warehouse.open(spark, data_dir)
    return registry.reconcile_registry(
        *map(warehouse.read, (SENSOR, SENSOR_TYPE, CITY, REGISTRY))
    )


def expire_events(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = None,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Delete events older than ``days`` and return the deleted and retained counts per date."""
    event_table = Warehouse.open(spark, data_dir).table(EVENT)
    events_before = event_table.read()
    upkeep.delete_expired_rows(event_table, clock(as_of) - days * DAY)
    return upkeep.build_retention_report(events_before, event_table.read())


def archive_cold_events(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = None,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Move events older than ``days`` into the reading table and return the outcome for each event."""
    as_of = clock(as_of)
    return upkeep.archive_cold_events(
        Warehouse.open(spark, data_dir), as_of - days * DAY, as_of
    )


def compact_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the reading table to deduplicate re-sent readings, and return it with conflicting values flagged."""
    return upkeep.deduplicate_reading_table(Warehouse.open(spark, data_dir)).select(
        "reading_id",
        "sensor_id",
        "reading_at",
        "reading_value",
        "is_anomaly",
        "copy_count",
        "has_conflict",
    )
