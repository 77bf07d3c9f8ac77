"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from streetgauge.plans.staging import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected edges ``(a, b)`` with ``component``, the ID of a representative node.

    Each iteration merges every node into the lowest-hash node it is known to be connected to. The graph shrinks
    by a constant factor in expectation, so even a long chain converges in a logarithmic number of iterations.
    Nodes without an edge to another node are omitted.
    """
    merge_maps = []
    edges = materialize(_normalize_edges(edges))
    while not edges.isEmpty():
        merge_map = materialize(_find_merge_targets(edges, seed=len(merge_maps)))
        merge_maps.append(merge_map)
        for side in ("a", "b"):
            edges = (
                edges.join(merge_map.toDF(side, "merged"), side)
                .withColumn(side, col("merged"))
                .drop("merged")
            )
        edges = materialize(_normalize_edges(edges))

    labels = edges.toDF("node", "component")
    for merge_map in reversed(merge_maps):
        labels = merge_map.join(
            labels.toDF("component", "final"), "component", "left"
        ).select("node", coalesce("final", "component").alias("component"))
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter("a < b").distinct()


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node reachable within any one Arrow batch, which covers all its neighbours."""

    # Nested so that Spark serialises the function by value and executors do not need this package installed.
    def find_batch_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, hash_a, hash_b = (column.to_numpy() for column in batch.columns)
            hashed = np.rec.fromarrays(
                [np.concatenate([hash_a, hash_b]), np.concatenate([a, b])],
                names="hash,node",
            )
            nodes, endpoints = np.unique(hashed, return_inverse=True)
            endpoints = endpoints.reshape(2, -1)
            parent = np.arange(len(nodes))
            while not np.array_equal(*parent[endpoints]):
                np.minimum.at(
                    parent, parent[endpoints].max(axis=0), parent[endpoints].min(axis=0)
                )
                while not np.array_equal(parent, parent[parent]):
                    parent = parent[parent]
            yield pa.record_batch(
                {
                    "node": nodes["node"],
                    "hash": nodes["hash"][parent],
                    "seen": nodes["node"][parent],
                }
            )

    return (
        edges.select("a", "b", xxhash64("a", lit(seed)), xxhash64("b", lit(seed)))
        .mapInArrow(find_batch_components, "node bigint, hash bigint, seen bigint")
        .groupBy("node")
        .agg(min_by("seen", "hash").alias("component"))
    )
