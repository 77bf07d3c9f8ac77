"""Initial warehouse load, with checks for the constraints that Parquet does not enforce."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from streetgauge.operators.audit import CONSTRAINTS, TableConstraints
from streetgauge.plans.concurrency import run_concurrently
from streetgauge.plans.joins import skew_join
from streetgauge.plans.staging import materialize
from streetgauge.sources.schemas import Layout
from streetgauge.sources.table import Batch
from streetgauge.sources.warehouse import Warehouse

_INITIAL_LOAD_BATCH = Batch("first_load")


def get_quarantine_spec(spec: Layout) -> Layout:
    """Return the spec of the quarantine table for rejected rows: all original columns plus ``reason``."""
    return Layout(f"refused_{spec.name}", (*spec.columns, "reason string"))


def load_tables(source: Warehouse, target: Warehouse) -> DataFrame:
    """Copy the relational tables in dependency order, and return counts of loaded and quarantined rows.

    A row is ``invalid`` if it violates a not-null or range constraint, an ``orphan`` if a foreign key references a row
    that was not loaded, and a ``duplicate`` if a loaded row with a lower id has the same unique key. Primary keys are
    assumed to be unique. Tables that are already loaded are not reloaded.
    """
    for constraints in CONSTRAINTS:
        table = target.table(constraints.layout)
        if not table.has(_INITIAL_LOAD_BATCH) and not table.read().isEmpty():
            raise ValueError(
                f"The warehouse at {target.root} already has rows in {constraints.layout.name}."
            )
    return reduce(
        DataFrame.union,
        [
            _load_table(source.read(constraints.layout), constraints, target)
            for constraints in CONSTRAINTS
        ],
    )


def _load_table(
    df: DataFrame, constraints: TableConstraints, target: Warehouse
) -> DataFrame:
    table = target.table(constraints.layout)
    quarantine = target.table(get_quarantine_spec(constraints.layout))
    validated = _with_rejection_reason(df, constraints, target)
    run_concurrently(
        target.spark,
        lambda: table.append(validated.filter("reason IS NULL"), _INITIAL_LOAD_BATCH),
        lambda: quarantine.append(
            validated.filter("reason IS NOT NULL"), _INITIAL_LOAD_BATCH
        ),
    )
    return (
        table.read()
        .withColumn("reason", lit("loaded"))
        .union(quarantine.read())
        .groupBy(
            lit(constraints.layout.name).alias("table_name"),
            col("reason").alias("outcome"),
        )
        .agg(
            count("*").alias("row_count"),
            F.sum(col(constraints.primary_key).cast("decimal(28,0)")).alias("id_sum"),
        )
    )


def _with_rejection_reason(
    df: DataFrame, constraints: TableConstraints, target: Warehouse
) -> DataFrame:
    reason = when(constraints.has_forbidden_null(), "invalid")
    for column, (low, high) in constraints.ranges.items():
        reason = reason.when(~col(column).between(low, high), "invalid")
    for column, parent in constraints.references.items():
        df = df.join(
            target.read(parent).select(column, lit(True).alias(f"has_{column}")),
            column,
            "left",
        )
        reason = reason.when(col(f"has_{column}").isNull(), "orphan")
    validated = df.select(*constraints.layout.types, reason.alias("reason"))
    if not constraints.unique:
        return validated

    validated = validated.withColumn(
        "unique_value", struct(*constraints.compared(constraints.unique))
    )
    first_ids = (
        validated.filter("reason IS NULL")
        .groupBy("unique_value")
        .agg(F.min(constraints.primary_key).alias("first_id"))
    )
    duplicate_reason = when(col("first_id") < col(constraints.primary_key), "duplicate")
    return materialize(
        skew_join(validated, first_ids, "unique_value", "left").withColumn(
            "reason", coalesce("reason", duplicate_reason)
        )
    )
