"""Splits documents into contiguous shards of roughly equal byte size using global prefix sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, octet_length, struct, xxhash64

from streetgauge.llm.columns import cast_id, text_or_empty
from streetgauge.llm.prefix_sums import PrefixSums
from streetgauge.plans.sizes import broadcast_if_small
from streetgauge.plans.staging import materialize


def assign_shards(
    docs: DataFrame, n_shards: int, order: Column | None = None
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns, replacing any existing columns with those names.

    Documents are sorted by ``order``, if given, and then by ``doc_id``. A document's size is its UTF-8 length plus one
    separator byte. The total is split into equal byte ranges, and each document is assigned to the shard containing
    its midpoint. A shard therefore deviates from its target size by at most the largest document, and can be empty
    only next to a document larger than the target. ``slot`` is the zero-based position within the shard.

    Null text has size 1 and null ids sort first. Rows with the same id are ordered by text size and hash, and each
    gets its own slot. Texts are shuffled once, and the output is ready for ``write_shards``. Empty input returns an
    empty DataFrame.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    wide_df = docs.drop("size", "shard", "slot").select(
        struct("*").alias("given"),
        *([] if order is None else [order.alias("order")]),
        cast_id(),
        (octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )
    narrow_df = materialize(wide_df.drop("given"))
    total_bytes = narrow_df.agg(F.sum("size")).first()[0] or 1
    prefix_sums = PrefixSums(
        narrow_df,
        narrow_df.columns,
        {"bytes_before": col("size"), "rows_before": lit(1)},
    )
    shard = expr(
        f"int(CAST(2 * bytes_before + size AS DECIMAL(20)) * {n_shards} div {2 * total_bytes})"
    )

    shard_starts = materialize(
        prefix_sums.add_to(narrow_df)
        .groupBy(shard.alias("shard"))
        .agg(F.min("rows_before").alias("first_row"))
    )
    return (
        prefix_sums.add_to(wide_df)
        .withColumn("shard", shard)
        .join(broadcast_if_small(shard_starts), "shard")
        .select(
            "given.*",
            "size",
            "shard",
            (col("rows_before") - col("first_row")).alias("slot"),
        )
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. Multiple tasks can write to a shard, and each file is sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
