"""Ordered string aggregation that avoids sorting or collecting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, collect_list, sort_array, struct

from streetgauge.plans.blocks import BLOCK_COL, with_blocks


def concat_ordered(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    text: Column,
    separator: str,
    output_col: str,
) -> DataFrame:
    """Concatenate ``text`` per key, ordered by ``order_col``, into ``output_col``.

    Each block is sorted and concatenated independently. The final task for a key receives only those partial
    strings, whose total size is no larger than the output value.
    """

    def concat_sorted(sort_col: str, value: Column) -> Column:
        sorted_values = sort_array(
            collect_list(struct(sort_col, value.alias("_piece")))
        )
        return array_join(sorted_values["_piece"], separator).alias(output_col)

    partials = (
        with_blocks(df, keys, [order_col])
        .groupBy(*keys, BLOCK_COL)
        .agg(concat_sorted(order_col, text))
    )
    # Spark underestimates the size of long strings, so hint a sort-merge join to prevent a downstream broadcast.
    return (
        partials.groupBy(*keys)
        .agg(concat_sorted(BLOCK_COL, col(output_col)))
        .hint("merge")
    )
