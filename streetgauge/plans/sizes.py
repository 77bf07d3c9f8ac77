"""Size-based broadcast and partitioning helpers. All but two use Spark's plan statistics and trigger no job."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

MAX_BROADCAST_BYTES = 64 * 2**20
# Sorting or grouping this many narrow rows takes tens of MB.
ROWS_PER_TASK = 500_000


def broadcast_if_small(df: DataFrame, row_bytes: Column | int = 64) -> DataFrame:
    """Measure a materialized DataFrame and add a broadcast hint if it is within ``MAX_BROADCAST_BYTES``.

    Use this when the other side of the join is so wide that avoiding its shuffle justifies a larger broadcast
    than Spark would choose. No hint is added if the session has disabled automatic broadcast joins.
    """
    if _get_sql_conf(df).autoBroadcastJoinThreshold() < 0:
        return df
    size_bytes = df.agg(F.sum(lit(row_bytes))).first()[0] or 0
    return broadcast(df) if size_bytes <= MAX_BROADCAST_BYTES else df


def compute_partition_count(df: DataFrame) -> int:
    """Count the rows and return the partition count for ``ROWS_PER_TASK`` rows each, with at least one per core.

    Adaptive execution never splits window or aggregate partitions. With the session's fixed number of shuffle
    partitions, memory use per task would grow with the input.
    """
    return max(
        math.ceil(df.count() / ROWS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return _estimate_size_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def fits_single_partition(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough that adaptive execution would coalesce it into one partition."""
    spark = df.sparkSession
    min_size = spark.conf.get("spark.sql.adaptive.coalescePartitions.minPartitionSize")
    return _estimate_size_bytes(
        df
    ) < spark.sparkContext._jvm.org.apache.spark.util.Utils.byteStringAsBytes(min_size)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Larger inputs are already split."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        df.isStreaming
        or _estimate_size_bytes(df) >= cores * _get_sql_conf(df).filesOpenCostInBytes()
    ):
        return df
    return df.repartition(cores)


def _estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()
