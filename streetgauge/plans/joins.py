"""Skew-tolerant joins between large tables and per-key aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, desc, row_number

from streetgauge.plans.sizes import fits_broadcast


def skew_join(
    df: DataFrame, agg_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate on the same keys in a way that lets Spark split a hot key.

    Adaptive execution splits a skewed join only if both sides come directly from a shuffle, and an aggregate
    already partitioned by the join key does not. Rebalancing the aggregate adds that shuffle, and also gives
    Spark its actual size in time to choose a broadcast join.
    """
    return df.join(agg_df.hint("rebalance"), on, how)


def aggregate_with_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: str,
    by: Sequence[str],
    aggs: Sequence[Column],
    merge_aggs: Sequence[Column],
) -> DataFrame:
    """Aggregate ``df`` by the non-key columns of ``lookup`` and its own columns ``by``, without shuffling raw rows.

    A small lookup is broadcast. Otherwise ``df`` is pre-aggregated with ``aggs``, so that a hot key contributes
    only a few rows to the join, and the partial results are combined with ``merge_aggs``.
    """
    group_keys = [*lookup.drop(on).columns, *by]
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), on).groupBy(*group_keys).agg(*aggs)
    return (
        df.groupBy(on, *by)
        .agg(*aggs)
        .join(lookup, on)
        .groupBy(*group_keys)
        .agg(*merge_aggs)
    )


def with_dense_rank(
    df: DataFrame, keys: Sequence[str], score_col: str, rank_col: str
) -> DataFrame:
    """Add a dense rank per key by descending score. Intended for low-cardinality scores.

    The window runs over distinct scores only, so a group's rows are never sent to a single task.
    """
    window = Window.partitionBy(*keys).orderBy(desc(score_col))
    ranks = (
        df.select(*keys, score_col)
        .distinct()
        .withColumn(rank_col, row_number().over(window))
    )
    return skew_join(df, ranks, [*keys, score_col]).select(*df.columns, rank_col)
