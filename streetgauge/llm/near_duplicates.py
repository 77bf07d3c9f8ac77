"""Near-duplicate detection by a multi-index Hamming join on MinHash signatures, verified by exact Jaccard similarity.

1. Documents with identical shingle sets are collapsed into one node, so exact duplicates add no further cost.
2. Each node is indexed by its ``HammingIndex`` keys. Nodes that share a key are candidates.
3. Each candidate is compared with one leader, the most central node it shares a key with. Candidates that match are
   connected through the leader and need no pairwise comparison, which resolves a large cluster of near-duplicates in
   linear time.
4. Unresolved candidates are compared in tiles of bounded size. Each tile returns a spanning forest of its edges, so
   the full set of pairs in a group is never materialized.
5. Texts based on the same template share keys without being duplicates, which would make the tiles grow
   quadratically. Candidates that need too many comparisons are therefore reindexed by their rarest shingles (prefix
   filtering). This loses no edges and separates texts that share only the template. Steps 3 and 4 then run on them.
6. The connected components of all these edges are the duplicate groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    row_number,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from streetgauge.llm.columns import cast_id, unique_column_name, text_or_empty
from streetgauge.llm.minhash import HammingIndex, sketch
from streetgauge.plans.components import connected_components
from streetgauge.plans.joins import skew_join
from streetgauge.plans.sizes import broadcast_if_small, repartition_if_small
from streetgauge.plans.staging import materialize

# Per-row overhead in a tile, measured in shingles, so that tiles of very short texts are also bounded.
_SHINGLES_PER_ROW = 128
_MAX_SHRINK_FACTOR = 16


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    percent: int = 80,
    index: HammingIndex | None = None,
    tile_shingles: int = 2**18,
    crowd_size: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest connected id), ``kept`` and ``n_rows`` per id.

    Two documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``percent``. There are no false positives. False negatives occur only beyond the radius of the ``index``: by default
    for one pair in 50,000 at the threshold, and far less often above it. Each side of a tile is limited to about
    ``tile_shingles`` shingles, and candidates that need more than ``crowd_size`` comparisons are reindexed. Neither
    setting can cause a missed match.

    Texts that are null or have no words match nothing and are kept. The same applies to rows with a null id, which are
    aggregated into one output row. Rows with the same id count as one document; if their texts differ, the one with
    the lowest shingle set digest is used. Other columns are ignored. Text is never truncated, and empty input returns
    an empty DataFrame.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingle_words must be positive, and percent between 1 and 100."
        )
    index = index or HammingIndex.for_similarity(percent / 100)
    texts = docs.select(cast_id(), text_or_empty().alias("text"))

    def build_sketches(
        df: DataFrame, *group_cols: str, with_shingles: bool = False
    ) -> DataFrame:
        text_sketch = sketch(
            col("text"), shingle_words, index.chunks, with_shingles=with_shingles
        )
        per_id = (
            repartition_if_small(df)
            .select(*group_cols, text_sketch.alias("sketch"))
            .groupBy(*group_cols)
        )
        per_id = per_id.agg(F.min("sketch").alias("sketch"), count("*").alias("n_rows"))
        return materialize(per_id.select(*group_cols, "n_rows", "sketch.*"))

    def build_verified_edges(
        shingle_sets: DataFrame, leader_groups: DataFrame, undecided: DataFrame
    ) -> DataFrame:
        leader_edges = leader_groups.filter("party.follows").select(
            col("node").alias("a"), col("party.leader").alias("b")
        )
        return leader_edges.union(
            _compare_in_tiles(
                _tiles(undecided, tile_shingles), shingle_sets, index, percent
            )
        )

    sketches = build_sketches(texts, "doc_id")
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    nodes = materialize(
        valid_sketches.groupBy("digest", "signature").agg(F.min("doc_id").alias("node"))
    )
    postings = _signature_postings(nodes, index)

    candidates = texts.withColumnRenamed("doc_id", "node").join(
        broadcast_if_small(_select_leaders(postings)), "node"
    )
    shingle_sets = build_sketches(candidates, "node", "leader", with_shingles=True)
    leader_groups = _compare_with_leaders(shingle_sets, percent)
    undecided, skewed_nodes = _split_skewed_candidates(
        _find_unresolved_candidates(postings, leader_groups), crowd_size
    )
    edges = build_verified_edges(shingle_sets, leader_groups, undecided)

    if not skewed_nodes.isEmpty():
        postings = _prefix_filter_postings(
            shingle_sets.join(broadcast_if_small(skewed_nodes), "node"), percent
        )
        shingle_sets = materialize(
            shingle_sets.drop("leader").join(
                broadcast_if_small(_select_leaders(postings)), "node"
            )
        )
        leader_groups = _compare_with_leaders(shingle_sets, percent)
        edges = edges.union(
            build_verified_edges(
                shingle_sets,
                leader_groups,
                _find_unresolved_candidates(postings, leader_groups),
            )
        )

    components = _label_components_by_min_node(edges)
    by_digest = materialize(
        nodes.join(components, "node", "left").select(
            "digest", coalesce("first", "node").alias("first")
        )
    )
    component_id = when(col("doc_id").isNotNull(), coalesce("first", "doc_id"))
    return sketches.join(by_digest, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id in each duplicate group, and all rows with a null id. Columns are unchanged.

    If several rows share that id, the one whose JSON representation sorts first is kept.
    """
    components = find_near_duplicates(
        docs, shingle_words=shingle_words, percent=percent
    )
    id_col = unique_column_name(docs, "affected_id")
    affected = components.filter("doc_id IS NOT NULL AND (NOT kept OR n_rows > 1)")
    affected = materialize(affected.select(col("doc_id").alias(id_col), "kept"))
    join_condition = col("doc_id") == col(id_col)

    unaffected = docs.join(
        broadcast_if_small(affected.select(id_col)), join_condition, "left_anti"
    )
    duplicate_ids = affected.filter("kept").select(id_col)
    if duplicate_ids.isEmpty():
        return unaffected
    duplicate_rows = docs.join(
        broadcast_if_small(duplicate_ids), join_condition, "left_semi"
    ).select(struct("*").alias("row"))
    deduplicated = duplicate_rows.groupBy("row.doc_id").agg(
        min_by("row", to_json("row")).alias("row")
    )
    return unaffected.union(deduplicated.select("row.*"))


def _signature_postings(nodes: DataFrame, index: HammingIndex) -> DataFrame:
    # Signatures are much smaller than their exploded keys, so repartition first to keep each task's partial counts in
    # memory.
    repartitioned = nodes.repartition(_shuffle_partitions(nodes), "node")
    return _filter_shared_keys(
        repartitioned.select("node", explode(index.keys(col("signature"))).alias("key"))
    )


def _prefix_filter_postings(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Index each node by every shingle that could be the rarest one it shares with a matching node.

    The pair's overlap is limited to that shingle and more frequent ones, which must be enough to meet the threshold
    against the smallest set containing it. Both nodes of a matching pair pass this filter on the same shingle
    (Xiao, Wang, Lin and Yu, 2008).
    """
    postings = shingle_sets.select(
        "node", "n_shingles", explode("shingles").alias("key")
    )
    key_stats = postings.groupBy("key").agg(
        count("*").alias("holders"), F.min("n_shingles").alias("smallest")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), "key")
    can_match = _meets_jaccard_threshold(
        col("reach"), col("n_shingles") + greatest("smallest", "reach"), percent
    )
    prefix_postings = (
        postings.join(materialize(key_stats.filter("holders > 1")), "key")
        .withColumn("reach", row_number().over(frequency_window).cast("bigint"))
        .filter(can_match)
    )
    return _filter_shared_keys(materialize(prefix_postings.select("node", "key")))


def _filter_shared_keys(postings: DataFrame) -> DataFrame:
    """Return ``node``, ``key`` and the key's node count (``holders``) for keys shared by multiple nodes."""
    shared_keys = materialize(
        postings.groupBy("key").agg(count("*").alias("holders")).filter("holders > 1")
    )
    return materialize(postings.join(shared_keys.hint("shuffle_hash"), "key"))


def _select_leaders(postings: DataFrame) -> DataFrame:
    """Select each node's leader: the most central node it shares a key with.

    An original text shares the most keys with its near-duplicates, so that count is used as the centrality.
    """
    centrality = F.sum("holders").over(Window.partitionBy("node"))
    scored = postings.select(
        "key", struct(centrality.alias("centrality"), "node").alias("best")
    )
    best_per_key = scored.groupBy("key").agg(F.max("best").alias("best"))
    return materialize(
        skew_join(postings, best_per_key, "key")
        .groupBy("node")
        .agg(F.max("best")["node"].alias("leader"))
    )


def _compare_with_leaders(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return each node's leader group (``party``): its leader and whether it matches that leader (``follows``)."""
    leaders = shingle_sets.select(
        col("node").alias("leader"), col("shingles").alias("leading")
    )
    leaders = leaders.join(
        broadcast_if_small(materialize(shingle_sets.select("leader").distinct())),
        "leader",
        "left_semi",
    )
    overlap = size(array_intersect("shingles", "leading")).cast("bigint")
    matches_leader = _meets_jaccard_threshold(
        overlap, col("n_shingles") + size("leading"), percent
    )
    leader_group = struct("leader", matches_leader.alias("follows"))
    return materialize(
        skew_join(shingle_sets, leaders, "leader").select(
            "node", "n_shingles", leader_group.alias("party")
        )
    )


def _find_unresolved_candidates(
    postings: DataFrame, leader_groups: DataFrame
) -> DataFrame:
    """Pair each node with every leader group (``rival``) that shares one of its keys.

    Nodes that match the same leader are already connected, so they are not paired with their own group.
    """
    members = materialize(postings.select("node", "key").join(leader_groups, "node"))
    groups_per_key = members.groupBy("key", col("party").alias("rival")).agg(
        count("*").alias("members")
    )
    needs_comparison = expr("party != rival OR (NOT party.follows AND members > 1)")
    return materialize(
        skew_join(members, groups_per_key, "key")
        .filter(needs_comparison)
        .select("node", "n_shingles", "party", "rival")
        .distinct()
    )


def _split_skewed_candidates(
    undecided: DataFrame, crowd_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the candidates in non-skewed group pairs, and the distinct nodes in skewed ones.

    A pair of groups is skewed if both sides must be compared with more than ``crowd_size`` nodes.
    """
    over_limit = (
        undecided.groupBy(col("rival").alias("party"))
        .count()
        .filter(col("count") > crowd_size)
    )
    skewed_groups = materialize(over_limit.select("party", lit(True).alias("in_crowd")))
    flagged = undecided.join(skewed_groups, "party", "left").join(
        skewed_groups.toDF("rival", "faces_crowd"), "rival", "left"
    )
    is_skewed = expr("in_crowd IS NOT NULL AND faces_crowd IS NOT NULL")
    return materialize(flagged.filter(~is_skewed)), materialize(
        flagged.filter(is_skewed).select("node").distinct()
    )


def _tiles(undecided: DataFrame, tile_shingles: int) -> DataFrame:
    """Split each pair of leader groups into blocks, and assign each node to one ``tile`` per block of the other group.

    Larger blocks mean less shuffling, so the block size is reduced only when there is too little work for every task.
    """
    total_size = F.sum(col("n_shingles") + _SHINGLES_PER_ROW)
    size_per_task = (undecided.agg(total_size).first()[0] or 0) / _shuffle_partitions(
        undecided
    )
    n_blocks = ceil(
        total_size
        / min(tile_shingles, max(size_per_task, tile_shingles / _MAX_SHRINK_FACTOR))
    )
    block_counts = undecided.groupBy("party", "rival").agg(
        least(n_blocks, count("*")).alias("blocks")
    )
    grid_sizes = block_counts.join(
        block_counts.toDF("rival", "party", "rival_blocks"), ["party", "rival"]
    )

    node_block = struct("party", pmod(xxhash64("node"), col("blocks")).alias("block"))
    other_block = struct(col("rival").alias("party"), "block")
    return (
        skew_join(undecided, grid_sizes, ["party", "rival"])
        .withColumn("block", expr("explode(sequence(0, rival_blocks - 1))"))
        .select(
            "node",
            xxhash64(
                least(node_block, other_block), greatest(node_block, other_block)
            ).alias("tile"),
            (node_block <= other_block).alias("is_left"),
            (node_block >= other_block).alias("is_right"),
        )
    )


def _compare_in_tiles(
    tiles: DataFrame, shingle_sets: DataFrame, index: HammingIndex, percent: int
) -> DataFrame:
    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        sizes = tile["n_shingles"].to_numpy()
        signatures = (
            tile["signature"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(nodes), -1)
        )
        encoded = tile["shingles"].combine_chunks().flatten().dictionary_encode()
        shingles = np.split(encoded.indices.to_numpy(), np.cumsum(sizes)[:-1])
        small_side, large_side = sorted(
            (np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")),
            key=len,
        )

        components = np.arange(len(nodes))
        in_current_set = np.zeros(len(encoded.dictionary), bool)
        for row in small_side:
            candidates = large_side[components[large_side] != components[row]]
            candidates = candidates[
                index.share_key(signatures[row], signatures[candidates])
            ]
            if len(candidates):
                in_current_set[shingles[row]] = True
                is_shared = in_current_set[
                    np.concatenate(
                        [shingles[candidate] for candidate in candidates.tolist()]
                    )
                ]
                in_current_set[shingles[row]] = False
                overlaps = np.add.reduceat(
                    is_shared,
                    np.cumsum(sizes[candidates]) - sizes[candidates],
                    dtype=np.int64,
                )
                matches = candidates[
                    _meets_jaccard_threshold(
                        overlaps, sizes[row] + sizes[candidates], percent
                    )
                ]
                components[np.isin(components, components[matches])] = components[row]
        non_roots = np.flatnonzero(components != np.arange(len(nodes)))
        return pa.table({"a": nodes[non_roots], "b": nodes[components[non_roots]]})

    tile_rows = shingle_sets.select("node", "n_shingles", "signature", "shingles").join(
        broadcast_if_small(materialize(tiles)), "node"
    )
    return tile_rows.groupBy("tile").applyInArrow(
        build_spanning_forest, "a bigint, b bigint"
    )


def _meets_jaccard_threshold(overlap, size_sum, percent: int):
    """Check ``100 * intersection >= percent * union``. Accepts Spark columns or NumPy arrays."""
    return (100 + percent) * overlap >= percent * size_sum


def _label_components_by_min_node(edges: DataFrame) -> DataFrame:
    labels = materialize(connected_components(edges))
    return skew_join(
        labels,
        labels.groupBy("component").agg(F.min("node").alias("first")),
        "component",
    ).drop("component")


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
