"""Range-partition hot keys into ordered blocks of similar size to avoid skew in window functions.

A window partitioned by sensor sends all of that sensor's rows to one task. Here a key with few rows stays in
one block, while a hot key is split at its own quantiles into a number of blocks proportional to its size,
regardless of how its rows are distributed over time. Callers apply their window per key and block, then correct
the results across block boundaries using one summary row per block.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    get,
    lit,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from streetgauge.functions.clock import ISO_TIMESTAMP_OPTIONS
from streetgauge.plans.sizes import fits_single_partition

BLOCK_COL = "_block"
IS_HOT_COL = "_is_hot"

BLOCKS_PER_PARTITION = 8
MAX_BLOCKS = 2**15
SAMPLES_PER_BLOCK = 8
# A key is split only if it fills at least this many blocks, normally half of an average partition.
HOT_KEY_BLOCKS = 4


def with_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *, partitions: int = 0
) -> DataFrame:
    return BlockPartitioner(df, keys, order, partitions=partitions).assign(df)


class BlockPartitioner:
    """Range partitioner for hot keys, with boundaries sampled from a DataFrame. Key and order columns must not be null.

    The boundaries affect only task balance, never results. Sampling scans the key and order columns, so inputs
    that are expensive to compute should be materialized first. If ``keys`` is empty, all rows form one hot key.
    Small tables are not split unless ``cut_small`` is set, for inputs that represent wider rows or expensive work.
    Blocks are sized for the session's shuffle partition count or ``partitions``, whichever is larger.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        cut_small: bool = False,
        partitions: int = 0,
    ):
        # Use a single bigint key unhashed, so that filters on the hot keys benefit from file skipping.
        is_single_bigint_key = (
            len(keys) == 1 and dict(df.dtypes).get(keys[0]) == "bigint"
        )
        key_hash = (
            keys[0] if is_single_bigint_key else f"xxhash64({', '.join(keys) or 0})"
        )
        self._place = struct(expr(key_hash).alias("_key"), *order)
        sort_keys = df.select(self._place.alias("_place"))
        self._place_type = sort_keys.schema["_place"].dataType.toNullable()
        self._cuts = (
            []
            if not cut_small and fits_single_partition(df)
            else _sample_hot_key_boundaries(sort_keys, partitions)
        )
        hot_hashes = ", ".join(sorted({f"{boundary.key}L" for boundary in self._cuts}))
        self.is_hot = expr(f"{key_hash} IN ({hot_hashes})" if self._cuts else "false")

    def assign(self, df: DataFrame) -> DataFrame:
        """Add a block number and a hot-key flag to every row.

        * ``BLOCK_COL`` is non-decreasing in sort order within a key, and tied rows share a block. All rows in an
          odd-numbered block have the same sort key. A long run of ties always gets its own odd-numbered block.
        * ``IS_HOT_COL`` is true for keys split into multiple blocks. There are at most about ``MAX_BLOCKS``
          boundaries regardless of data size, so the block summaries of hot keys are safe to broadcast.
        """
        df = df.withColumns({BLOCK_COL: lit(0), IS_HOT_COL: self.is_hot})
        if not self._cuts:
            return df

        # Binary search for the number of boundaries at or before the row, resolving one bit per iteration.
        df = df.withColumn(
            "_place", when(col(IS_HOT_COL), self._place.cast(self._place_type))
        )
        sort_key = col("_place")
        search_index = col(BLOCK_COL)
        for bit in reversed(range(len(self._cuts).bit_length())):
            mid_boundary = get(
                self._as_array(self._cuts[2**bit - 1 :: 2 ** (bit + 1)]), search_index
            )
            df = df.withColumn(
                BLOCK_COL,
                2 * search_index + when(sort_key >= mid_boundary, 1).otherwise(0),
            )
        is_on_boundary = sort_key == get(self._as_array(self._cuts), search_index - 1)
        return df.withColumn(
            BLOCK_COL, 2 * search_index - when(is_on_boundary, 1).otherwise(0)
        ).drop("_place")

    def _as_array(self, boundaries: list[Row]) -> Column:
        return from_json(
            lit(f"[{','.join(boundary.place for boundary in boundaries)}]"),
            ArrayType(self._place_type),
        )


def _sample_hot_key_boundaries(sort_keys: DataFrame, min_partitions: int) -> list[Row]:
    """Return sorted boundaries at evenly spaced quantiles of the hot keys, each as a key hash and a JSON sort key.

    As in a range partitioner, the sample size depends only on the partition count.
    """
    conf = sort_keys.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    partitions = max(
        int(initial_partitions or conf.get("spark.sql.shuffle.partitions")),
        min_partitions,
    )
    num_blocks = min(BLOCKS_PER_PARTITION * partitions, MAX_BLOCKS)
    sample = sort_keys.sample(
        fraction=min(1.0, SAMPLES_PER_BLOCK * num_blocks / max(sort_keys.count(), 1)),
        seed=0,
    )

    quantiles = expr(
        f"filter(sort_array(collect_list(_place)), (_, index) -> (index + 1) % {SAMPLES_PER_BLOCK} = 0)"
    )
    serialized_boundaries = transform(
        quantiles,
        lambda boundary: struct(
            boundary["_key"].alias("key"),
            to_json(boundary, ISO_TIMESTAMP_OPTIONS).alias("place"),
        ),
    )
    boundaries = sample.agg(serialized_boundaries).first()[0]
    boundaries_per_key = Counter(boundary.key for boundary in boundaries)
    return [
        boundary
        for boundary in boundaries
        if boundaries_per_key[boundary.key] >= HOT_KEY_BLOCKS
    ]
