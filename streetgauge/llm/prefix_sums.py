"""Distributed prefix sums over a global sort order, computed from per-range totals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, zeroifnull

from streetgauge.plans.blocks import BLOCK_COL, IS_HOT_COL, BlockPartitioner
from streetgauge.plans.staging import materialize


class PrefixSums:
    """Computes exclusive prefix sums of ``amounts``, ordered by ``order`` and partitioned by ``partition_by``.

    The data is range-partitioned, and each range's offset (the total of all preceding ranges) is computed once from
    ``df``. The window for a row then covers only its own range. ``df`` may be a narrow projection of the DataFrame
    passed to ``add_to``, so that wide rows are read and shuffled only once.
    """

    def __init__(
        self,
        df: DataFrame,
        order: Sequence[str],
        amounts: Mapping[str, Column],
        partition_by: Sequence[str] = (),
    ):
        self._ranges = BlockPartitioner(df, partition_by, order, cut_small=True)
        self._range_key = [*partition_by, BLOCK_COL]
        self._order = order
        self._amounts = amounts
        # BlockPartitioner bounds the number of ranges regardless of data size, so one task can sum their totals.
        range_totals = (
            self._ranges.assign(df)
            .filter(IS_HOT_COL)
            .groupBy(self._range_key)
            .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
            .repartition(1)
        )
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(BLOCK_COL)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets = [F.sum(name).over(window).alias(name) for name in amounts]
        self._carried = materialize(range_totals.select(*self._range_key, *offsets))

    def add_to(self, df: DataFrame) -> DataFrame:
        window = (
            Window.partitionBy(*self._range_key)
            .orderBy(*self._order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        sums = {
            name: zeroifnull(name) + zeroifnull(F.sum(amount).over(window))
            for name, amount in self._amounts.items()
        }
        with_offsets = self._ranges.assign(df).join(
            broadcast(self._carried), self._range_key, "left"
        )
        return with_offsets.withColumns(sums).drop(BLOCK_COL, IS_HOT_COL)
