"""Runs of consecutive readings with an equal value (gaps and islands), found per block and merged at boundaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    when,
)

from streetgauge.plans.blocks import BLOCK_COL, IS_HOT_COL, with_blocks
from streetgauge.plans.sizes import compute_partition_count


def find_reading_runs(
    readings: DataFrame, run_col: str, predicate: Column
) -> DataFrame:
    """Find each sensor's maximal runs of readings with the same ``run_col`` value, ordered by time and ID.

    A run has ``sensor_id``, ``shared_value``, ``first_reading_id``, ``started_at``, ``ended_at``,
    ``reading_count``, ``instant_count`` (distinct timestamps), ``min_value``, ``max_value`` and ``next_at`` (the
    timestamp of the next reading). Only runs matching ``predicate``, a filter on those columns, are returned.
    """
    # Only the first and last segment of a hot sensor's block can belong to a longer run. These go to one task
    # per sensor, at most two per block. All other segments are complete runs and stay partitioned by block.
    is_boundary = col(IS_HOT_COL) & (col("opens_block") | col("next_at").isNull())
    segments = _find_run_segments(
        readings, run_col, is_boundary | predicate
    ).withColumn("lane", when(~is_boundary, col(BLOCK_COL)))
    window = Window.partitionBy("sensor_id", "lane").orderBy(BLOCK_COL, "piece")
    continues_run = col("opens_block") & lag("shared_value").over(window).eqNullSafe(
        col("shared_value")
    )
    same_timestamp = continues_run & (lag("ended_at").over(window) == col("started_at"))
    return (
        segments.withColumns(
            {
                "opens_run": ~continues_run,
                "instant_count": col("instant_count") - same_timestamp.cast("int"),
                "next_at": coalesce("next_at", lead("started_at").over(window)),
            }
        )
        .withColumn("run", count_if("opens_run").over(window))
        .groupBy("sensor_id", "lane", "run", "shared_value")
        .agg(
            F.min(when(col("opens_run"), col("first_reading_id"))).alias(
                "first_reading_id"
            ),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("reading_count").alias("reading_count"),
            F.sum("instant_count").alias("instant_count"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            max_by("next_at", BLOCK_COL).alias("next_at"),
        )
        .filter(predicate)
        .drop("lane", "run")
    )


def _find_run_segments(
    readings: DataFrame, run_col: str, predicate: Column
) -> DataFrame:
    """Return the run segments, split at block boundaries, that match ``predicate``."""
    # When values change often, most segments are a single reading. Filtering those early avoids a group for each.
    return (
        _assign_run_segments(readings, run_col)
        .filter(~(col("opens_piece") & col("closes_piece")) | predicate)
        .groupBy(
            "sensor_id", BLOCK_COL, IS_HOT_COL, "piece", "opens_block", "shared_value"
        )
        .agg(
            F.min("first_reading_id").alias("first_reading_id"),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("reading_count").alias("reading_count"),
            F.sum("instant_count").alias("instant_count"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            when(count("next_at") == count("*"), F.max("next_at")).alias("next_at"),
        )
        .filter(predicate)
    )


def _assign_run_segments(readings: DataFrame, run_col: str) -> DataFrame:
    """Add each reading's segment number within its block (``piece``) and its inputs to the segment aggregates."""
    order_cols = ["reading_at", "reading_id"]
    projected = readings.select(
        "sensor_id", *order_cols, "reading_value", col(run_col).alias("shared_value")
    )
    num_partitions = compute_partition_count(projected)
    window = Window.partitionBy("sensor_id", BLOCK_COL).orderBy(*order_cols)
    starts_segment = col("opens_piece")
    reading_at = col("reading_at")
    value = col("reading_value")
    return (
        with_blocks(projected, ["sensor_id"], order_cols, partitions=num_partitions)
        .repartition(num_partitions, "sensor_id", BLOCK_COL)
        .withColumns(
            {
                "opens_piece": ~lag("shared_value")
                .over(window)
                .eqNullSafe(col("shared_value")),
                "closes_piece": ~lead("shared_value")
                .over(window)
                .eqNullSafe(col("shared_value")),
                "previous_at": lag(reading_at).over(window),
                "next_at": lead(reading_at).over(window),
            }
        )
        .withColumn(
            "piece",
            count_if(starts_segment).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .withColumns(
            {
                "opens_block": col("piece") == 1,
                "first_reading_id": when(starts_segment, col("reading_id")),
                "started_at": reading_at,
                "ended_at": reading_at,
                "reading_count": lit(1),
                "instant_count": when(
                    starts_segment | (col("previous_at") < reading_at), 1
                ).otherwise(0),
                "min_value": value,
                "max_value": value,
            }
        )
    )
