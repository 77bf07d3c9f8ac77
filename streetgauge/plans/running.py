"""Running totals, row frames and exact percentiles per key, computed in blocks to handle skew.

Each function is equivalent to a window partitioned by the key alone. Aggregates from a hot key's other blocks
are joined in from a table with one row per such block; ``plans.blocks`` bounds its size.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, explode, greatest, lit, when

from streetgauge.plans.blocks import (
    BLOCK_COL,
    IS_HOT_COL,
    BlockPartitioner,
    with_blocks,
)

SIGN_COL = "_sign"
ROWS_PER_CHUNK = 2_000

_SALT_COL = "_salt"


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Add cumulative ``sums`` per key, including the current row. ``order_cols`` must be unique within a key."""
    window = (
        Window.partitionBy(*keys, BLOCK_COL)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    block_exprs = {name: F.sum(expr).over(window) for name, expr in sums.items()}
    return _add_preceding_block_totals(
        with_blocks(df, keys, order_cols), keys, block_exprs, sums, {}
    )


def with_preceding_totals(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add ``sums`` and ``maxima`` per key over the rows whose integer ``time_col`` is strictly lower.

    If there are no such rows, sums are 0 and maxima are null. Tied rows are excluded from each other's totals,
    so a large number of ties can be spread across the cluster by salting with ``id_col``.
    """
    sums, maxima, window = (
        sums or {},
        maxima or {},
        _preceding_rows_window(keys, time_col, 0),
    )
    block_exprs = {name: F.sum(expr).over(window) for name, expr in sums.items()}
    block_exprs |= {name: F.max(expr).over(window) for name, expr in maxima.items()}
    return _add_preceding_block_totals(
        _with_salt(with_blocks(df, keys, [time_col]), id_col),
        keys,
        block_exprs,
        sums,
        maxima,
    )


def with_trailing_totals(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    span: int,
    sums: Mapping[str, Column],
) -> DataFrame:
    """Add ``sums`` per key over ``[time_col - span, time_col)``. Each expression must be a multiple of ``SIGN_COL``.

    The cost per row is independent of the number of rows in the window. For a non-hot key the total is the
    difference of two running sums. A hot key's window may cross blocks, so each of its rows is duplicated
    ``span`` later with the opposite sign, which gives a single running sum that can be split at any point.
    """
    with_offsets = df.withColumn("_delay", F.expr(f"explode(array(0L, {span}L))"))
    blocks = BlockPartitioner(
        with_offsets.withColumn(time_col, col(time_col) + col("_delay")),
        keys,
        [time_col],
    )
    signs = when(blocks.is_hot, F.expr("array(1L, -1L)")).otherwise(F.expr("array(1L)"))
    signed = df.withColumn(SIGN_COL, explode(signs))
    timeline = blocks.assign(
        signed.withColumn(
            time_col, F.expr(f"IF({SIGN_COL} > 0, {time_col}, {time_col} + {span})")
        )
    )
    preceding = _preceding_rows_window(keys, time_col, 0)
    expired = _preceding_rows_window(keys, time_col, span)
    block_exprs = {
        name: F.sum(expr).over(preceding)
        - coalesce(F.sum(when(~col(IS_HOT_COL), expr)).over(expired), lit(0))
        for name, expr in sums.items()
    }
    totals = _add_preceding_block_totals(
        _with_salt(timeline, id_col), keys, block_exprs, sums, {}
    )
    return totals.filter(col(SIGN_COL) > 0).drop(SIGN_COL)


def with_row_frames(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    lookback: int,
    lookahead: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add window columns that read at most ``lookback`` preceding and ``lookahead`` following rows.

    ``position_col`` is a 1-based row number per key. Rows are split into chunks, and those near a boundary are
    replicated into the adjacent chunk so that its window frames are complete.
    """
    size = max(ROWS_PER_CHUNK, 10 * (lookback + lookahead))
    chunks = f"sequence(greatest({position_col} - {lookahead}, 0) div {size}, ({position_col} + {lookback}) div {size})"
    window = Window.partitionBy(*keys, "_chunk").orderBy(position_col)
    return (
        df.withColumn("_chunk", explode(F.expr(chunks)))
        .withColumns(build_columns(window))
        .filter(f"_chunk = {position_col} div {size}")
        .drop("_chunk")
    )


def exact_percentile(
    counts: DataFrame, keys: Sequence[str], value_col: str, count_col: str, percent: int
) -> DataFrame:
    """Return the nearest-rank percentile per key: the value at ascending rank ``ceil(percent * n / 100)`` of ``n``.

    ``counts`` holds the frequency of each value. The result contains the keys and ``value_col``.
    """
    blocked = with_blocks(counts, keys, [value_col])
    per_block = (
        blocked.filter(IS_HOT_COL)
        .groupBy(*keys, BLOCK_COL)
        .agg(F.sum(count_col).alias(count_col))
    )
    block_offsets = per_block.select(
        *keys,
        BLOCK_COL,
        F.sum(count_col).over(_preceding_blocks_window(keys)).alias("_below"),
        F.sum(count_col).over(Window.partitionBy(*keys)).alias("_all"),
    )
    block_window = Window.partitionBy(*keys, BLOCK_COL)
    running_count = F.sum(count_col).over(
        block_window.orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        blocked.join(broadcast(block_offsets), [*keys, BLOCK_COL], "left")
        .withColumns(
            {
                "_through": coalesce("_below", lit(0)) + running_count,
                "_all": coalesce("_all", F.sum(count_col).over(block_window)),
            }
        )
        .filter(
            f"({percent} * _all + 99) div 100 BETWEEN _through - {count_col} + 1 AND _through"
        )
        .select(*keys, value_col)
    )


def _preceding_blocks_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(BLOCK_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_salt(blocked: DataFrame, id_col: str) -> DataFrame:
    return blocked.withColumn(
        _SALT_COL, when(col(BLOCK_COL).bitwiseAND(1) == 1, col(id_col))
    )


def _preceding_rows_window(keys: Sequence[str], time_col: str, gap: int) -> WindowSpec:
    """Return a window over the rows of a salted block whose ``time_col`` is more than ``gap`` before the current row."""
    return (
        Window.partitionBy(*keys, BLOCK_COL, _SALT_COL)
        .orderBy(time_col)
        .rangeBetween(Window.unboundedPreceding, -gap - 1)
    )


def _add_preceding_block_totals(
    blocked: DataFrame,
    keys: Sequence[str],
    block_exprs: Mapping[str, Column],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column],
) -> DataFrame:
    def add_null_safe(left: Column, right: Column) -> Column:
        return coalesce(left + right, left, right, lit(0))

    measures = [(name, expr, F.sum, add_null_safe) for name, expr in sums.items()]
    measures += [(name, expr, F.max, greatest) for name, expr in maxima.items()]

    per_block = (
        blocked.filter(IS_HOT_COL)
        .groupBy(*keys, BLOCK_COL)
        .agg(*[aggregate(expr).alias(name) for name, expr, aggregate, _ in measures])
    )
    preceding_blocks = _preceding_blocks_window(keys)
    preceding_totals = per_block.select(
        *keys,
        BLOCK_COL,
        *[
            aggregate(name).over(preceding_blocks).alias(f"_carried{name}")
            for name, _, aggregate, _ in measures
        ],
    )
    return (
        blocked.withColumns(block_exprs)
        .join(broadcast(preceding_totals), [*keys, BLOCK_COL], "left")
        .select(
            *blocked.drop(BLOCK_COL, IS_HOT_COL, _SALT_COL).columns,
            *[
                merge(col(f"_carried{name}"), col(name)).alias(name)
                for name, _, _, merge in measures
            ],
        )
    )
