"""Mixes sources to target weights by Sainte-Laguë apportionment of fixed-size token blocks."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    least,
    lit,
    octet_length,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from streetgauge.llm.columns import (
    count_words,
    document_key,
    unique_column_name,
    text_or_empty,
)
from streetgauge.llm.prefix_sums import PrefixSums
from streetgauge.plans.joins import skew_join
from streetgauge.plans.sizes import broadcast_if_small, repartition_if_small
from streetgauge.plans.staging import materialize

# With many sources, the block size is reduced so that each source still gets this many blocks on average.
MIN_BLOCKS_PER_SOURCE = 32


class Mix:
    """A training mix of ``docs`` (``doc_id``, ``text``, ``source``) by ``weights`` (``source``, ``weight``).

    1. The token budget is ``share`` of all tokens, split across sources by weight. Each source is capped at
       ``max_epochs`` epochs, and any shortfall is redistributed to the others by weight.
    2. The budget is split into about ``shards * blocks_per_shard`` equal blocks. Each is allocated to the source with
       the highest quotient ``target / (2 * blocks allocated + 1)``, with ties broken by name. Every prefix of that
       sequence is itself a Sainte-Laguë apportionment, so splitting it into shards gives each shard integer quotas
       that track the targets.
    3. Each source's documents are shuffled using ``seed``, concatenated and repeated for each epoch. Blocks are read
       from the start of that token stream, so no document is repeated until all have been used. Only the block at the
       end of the last epoch can be partial.

    ``tokens`` is the token count per row and defaults to the word count. A null source is treated like any other and
    may have a weight. Sources without a positive weight are excluded, and multiple weights for a source are summed.
    Null text has no tokens and is never sampled. Rows with the same id, text and source count as one document of their
    combined size, so they are sampled together. Other columns are ignored. A long text can span many blocks, and empty
    input produces an empty mix.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        *,
        share: float = 1.0,
        max_epochs: int = 3,
        shards: int = 16,
        blocks_per_shard: int = 4096,
        seed: int = 0,
        tokens: Column | None = None,
    ):
        if min(share, max_epochs, shards, blocks_per_shard) <= 0:
            raise ValueError(
                "share, max_epochs, shards and blocks_per_shard must be positive."
            )
        n_tokens = (
            count_words(text_or_empty())
            if tokens is None
            else zeroifnull(tokens).cast("bigint")
        )
        doc_sizes = materialize(
            repartition_if_small(docs)
            .groupBy(_source_key(), document_key().alias("document"))
            .agg(F.sum(n_tokens).alias("size"))
        )
        sources, budget = _with_targets(
            _attach_source_weights(doc_sizes, weights), share, max_epochs
        )

        n_blocks = max(
            shards * blocks_per_shard, MIN_BLOCKS_PER_SOURCE * sources.count()
        )
        self.block_tokens = max(1, math.ceil(budget / n_blocks))
        self._docs = docs
        self._blocks = materialize(
            _apportion_blocks(sources, budget, self.block_tokens, max_epochs, shards)
        )

        source_quotas = self._blocks.groupBy("source").agg(
            (count("*") * self.block_tokens).alias("quota")
        )
        randomized = doc_sizes.withColumn("draw", xxhash64(lit(seed), "document"))
        with_offsets = PrefixSums(
            randomized, ["draw", "document"], {"start": col("size")}, ["source"]
        ).add_to(randomized)
        self._plan = materialize(
            materialize(with_offsets)
            .join(materialize(sources.join(source_quotas, "source", "left")), "source")
            .withColumn(
                "quota", least(zeroifnull("quota"), col("source_size") * max_epochs)
            )
            .withColumn("taken", _tokens_within_quota())
        )

    def documents(self) -> DataFrame:
        """Return each document's ``size``, its source's size and ``target``, and its sampled tokens (``taken``)."""
        return self._plan.select(
            "document.doc_id", "size", "source_size", "target", "taken", _source_name()
        )

    def quotas(self) -> DataFrame:
        """Return the number of ``blocks`` allocated to each source in each shard."""
        return self._blocks.groupBy("shard", _source_name()).agg(
            count("*").alias("blocks")
        )

    def pieces(self) -> DataFrame:
        """Return the document slices for a data loader to read.

        Each row places ``tokens`` tokens of a document, starting at ``first_token``, at ``offset`` within ``block``.
        """
        block_tokens = self.block_tokens
        return (
            self._plan.filter("taken > 0")
            .withColumn(
                "begin", expr("explode(sequence(start, quota - 1, source_size))")
            )
            .withColumn("end", expr("least(begin + size, quota)"))
            .withColumn(
                "seat",
                expr(
                    f"explode(sequence(begin div {block_tokens}, (end - 1) div {block_tokens}))"
                ),
            )
            .withColumn("cut", expr(f"greatest(begin, seat * {block_tokens})"))
            .join(self._blocks, ["source", "seat"])
            .select(
                "shard",
                "block",
                expr(f"cut - seat * {block_tokens}").alias("offset"),
                _source_name(),
                "document.doc_id",
                expr("cut - begin").alias("first_token"),
                expr(f"least(end, (seat + 1) * {block_tokens}) - cut").alias("tokens"),
            )
        )

    def rows(self) -> DataFrame:
        """Return the input rows, each repeated as many times as its document is sampled.

        Texts are never split: the document in which a source's last block ends is rounded to a whole number of copies.
        """
        join_key = struct(_source_key(), document_key().alias("document"))
        key_col = unique_column_name(self._docs, "key")
        copies_col = unique_column_name(self._docs, "copies")
        sampled = self._plan.filter("taken > 0 AND 2 * taken >= size").select(
            struct("source", "document").alias(key_col),
            expr("(2 * taken + size) div (2 * size)").alias(copies_col),
        )
        sampled = broadcast_if_small(
            sampled, 128 + zeroifnull(octet_length(f"{key_col}.source.name"))
        )
        joined = self._docs.join(sampled, join_key == col(key_col))
        return joined.withColumn(
            copies_col, explode(sequence(lit(1), col(copies_col)))
        ).drop(key_col, copies_col)


def cyclic_weights(docs: DataFrame, cycle: int = 3) -> DataFrame:
    """Assign weights 1 to ``cycle`` round-robin to the sources, in code point order with nulls last."""
    sources = docs.select(col("source").cast("string")).distinct()
    sources = materialize(sources.withColumn("is_null", col("source").isNull()))
    numbered = PrefixSums(sources, ["is_null", "source"], {"number": lit(1)}).add_to(
        sources
    )
    return numbered.select("source", (col("number") % cycle + 1).alias("weight"))


def _source_key() -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return struct(col("source").cast("string").alias("name")).alias("source")


def _source_name() -> Column:
    return col("source.name").alias("source")


def _attach_source_weights(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    valid_weights = weights.select(_source_key(), col("weight").cast("double")).filter(
        "weight > 0 AND weight < double('inf')"
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = valid_weights.groupBy("source").agg(
        F.sum("weight").alias("weight")
    )
    return materialize(
        skew_join(source_sizes, source_weights, "source", "left").fillna(
            {"weight": 0.0}
        )
    )


def _with_targets(
    sources: DataFrame, share: float, max_epochs: int
) -> tuple[DataFrame, float]:
    """Return the sources with a ``target`` token count, and the sum of the targets.

    Uses water-filling: the tokens per unit of weight increase until no further source reaches its limit.
    """
    weight = col("weight")
    limit = col("source_size") * max_epochs
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    tokens_per_weight, prev_capped_tokens = 0.0, None
    while True:
        is_capped = weight * tokens_per_weight > limit
        sums = [F.sum(when(is_capped, limit)), F.sum(when(~is_capped, weight))]
        capped_tokens, uncapped_weight = sources.agg(*map(zeroifnull, sums)).first()
        if capped_tokens == prev_capped_tokens or not uncapped_weight:
            targets = sources.withColumn(
                "target", least(weight * tokens_per_weight, limit)
            )
            return targets, budget if uncapped_weight else capped_tokens
        tokens_per_weight = max(
            tokens_per_weight, (budget - capped_tokens) / uncapped_weight
        )
        prev_capped_tokens = capped_tokens


def _apportion_blocks(
    sources: DataFrame, budget: float, block_tokens: int, max_epochs: int, shards: int
) -> DataFrame:
    """Return one row per ``block`` with its shard, its source and its index within that source (``seat``)."""
    n_blocks = round(budget / block_tokens)
    max_blocks = expr(
        f"least((source_size * {max_epochs} + {block_tokens - 1}) div {block_tokens}, {n_blocks})"
    )
    quotients = materialize(
        sources.filter((col("target") > 0) & (max_blocks > 0))
        .select(
            "source", "target", explode(sequence(lit(0), max_blocks - 1)).alias("seat")
        )
        .select(
            "source", "seat", expr("-target / (2 * seat + 1)").alias("highest_first")
        )
    )
    ranked = PrefixSums(
        quotients, ["highest_first", "source"], {"block": lit(1)}
    ).add_to(quotients)
    shard = expr(f"int(block * {shards} div {max(n_blocks, 1)})")
    return ranked.filter(col("block") < n_blocks).select(
        "block", shard.alias("shard"), "source", "seat"
    )


def _tokens_within_quota() -> Column:
    partial_epoch_tokens = "least(size, greatest(0, quota % source_size - start))"
    return expr(
        f"IF(quota > 0, quota div source_size * size + {partial_epoch_tokens}, 0)"
    )
