"""Tests that the query plan helpers match naive implementations and distribute hot keys across tasks."""

import math
import random
from collections import Counter
from itertools import groupby
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lead,
    least,
    lit,
    row_number,
    spark_partition_id,
)

from streetgauge.plans import running, sizes, staging
from streetgauge.plans.blocks import BLOCK_COL, IS_HOT_COL, with_blocks
from streetgauge.plans.components import connected_components
from streetgauge.plans.concurrency import run_concurrently
from streetgauge.plans.joins import skew_join
from streetgauge.plans.lists import concat_ordered
from streetgauge.plans.pushdown import build_range_predicate
from streetgauge.plans.runs import find_reading_runs
from streetgauge.plans.sizes import MAX_BROADCAST_BYTES, broadcast_if_small
from tests import brute_force
from tests.support import assert_same_rows, rows_moved, values

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def lopsided(spark):
    """Skewed data: key 0 has a third of the rows, mostly at early timestamps; key 1 has a sixth, at one timestamp."""
    return spark.range(30_000).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 = 1 THEN 1 ELSE 2 + id % 499 END AS key",
        "IF(key = 1, 7, bigint(pow(pmod(hash(id), 1000), 4))) AS at",
        "pmod(hash(id, 1), 200) - 100 AS value",
    )


def test_splits_hot_keys_into_small_ordered_blocks(lopsided):
    rows = sorted(
        values(
            with_blocks(lopsided, ["key"], ["at", "id"]),
            "key",
            "at",
            "id",
            BLOCK_COL,
            IS_HOT_COL,
        )
    )
    blocks = [(key, block) for key, _, _, block, _ in rows]
    assert blocks == sorted(blocks)
    assert {key for key, *_, is_hot in rows if is_hot} == {0, 1}
    assert max(Counter(blocks).values()) < len(rows) / 16


def test_running_totals_match_native_window(lopsided):
    expected = lopsided.withColumn(
        "total", F.sum("value").over(Window.partitionBy("key").orderBy("at", "id"))
    )
    assert_same_rows(
        running.with_running_totals(
            lopsided, ["key"], ["at", "id"], {"total": col("value")}
        ),
        expected.toArrow(),
    )


def test_preceding_totals_match_native_window_and_distribute_ties(lopsided, configure):
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("at")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    expected = lopsided.withColumns(
        {
            "total": coalesce(F.sum("value").over(preceding_window), lit(0)),
            "top": F.max("id").over(preceding_window),
        }
    )
    actual = running.with_preceding_totals(
        lopsided, ["key"], "at", "id", {"total": col("value")}, {"top": col("id")}
    )
    assert_same_rows(actual, expected.toArrow())

    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows_per_task = Counter(
        task
        for task, _ in values(
            actual.withColumn("task", spark_partition_id()), "task", "total"
        )
    )
    assert max(rows_per_task.values()) < 30_000 / 4


def test_trailing_totals_match_sliding_window(lopsided):
    df, span = lopsided.filter("id < 6000"), 10**10
    sliding_window = Window.partitionBy("key").orderBy("at").rangeBetween(-span, -1)
    actual = running.with_trailing_totals(
        df, ["key"], "at", "id", span, {"total": col(running.SIGN_COL) * col("value")}
    )
    assert_same_rows(
        actual,
        df.withColumn(
            "total", coalesce(F.sum("value").over(sliding_window), lit(0))
        ).toArrow(),
    )


def test_row_frames_span_chunk_boundaries(lopsided):
    key_window = Window.partitionBy("key").orderBy("at", "id")
    numbered = lopsided.withColumn("position", row_number().over(key_window))

    def build_window_columns(window):
        return {
            "behind": F.sum("value").over(window.rowsBetween(-47, 0)),
            "ahead": lead("value", 2).over(window),
        }

    actual = running.with_row_frames(
        numbered, ["key"], "position", 47, 2, build_window_columns
    )
    assert_same_rows(
        actual, numbered.withColumns(build_window_columns(key_window)).toArrow()
    )


def to_readings(df):
    return df.selectExpr(
        "id AS reading_id",
        "key AS sensor_id",
        "timestamp_micros(at) AS reading_at",
        "pmod(value, 8) AS reading_value",
    )


@pytest.mark.parametrize("length", [1, 2, 3])
def test_short_runs_match_sequential_scan_across_blocks(lopsided, monkeypatch, length):
    monkeypatch.setattr(sizes, "ROWS_PER_TASK", 500)
    readings = to_readings(lopsided)
    sorted_rows = sorted(
        values(readings, "sensor_id", "reading_at", "reading_id", "reading_value")
    )
    runs = [
        [row[2] for row in run]
        for _, run in groupby(sorted_rows, key=lambda row: (row[0], row[3]))
    ]
    actual = find_reading_runs(
        readings, "reading_value", col("reading_count") == length
    )
    assert sorted(values(actual, "first_reading_id")) == sorted(
        run[0] for run in runs if len(run) == length
    )


def test_run_detection_bounds_task_size_with_one_shuffle_partition(
    spark, lopsided, configure, monkeypatch
):
    configure("spark.sql.shuffle.partitions", 1)
    monkeypatch.setattr(sizes, "ROWS_PER_TASK", 1_000)
    with rows_moved(spark) as metrics:
        assert (
            find_reading_runs(
                to_readings(lopsided), "reading_value", col("instant_count") >= 4
            ).count()
            > 0
        )
    assert metrics["largest_task"] < 3_000


@pytest.mark.parametrize("percent", [50, 95])
def test_exact_percentile(lopsided, percent):
    values_by_key = {}
    for key, value in values(lopsided, "key", "at"):
        values_by_key.setdefault(min(key, 9), []).append(value)
    counts = lopsided.groupBy(least("key", lit(9)).alias("key"), "at").count()
    actual = running.exact_percentile(counts, ["key"], "at", "count", percent)
    assert values(actual, "key", "at", by="key") == [
        (key, sorted(group)[math.ceil(percent * len(group) / 100) - 1])
        for key, group in sorted(values_by_key.items())
    ]


def test_concat_ordered_preserves_order_across_blocks(lopsided):
    df = lopsided.withColumn("code", concat(lit("é"), "id"))
    expected = {}
    for key, code in sorted(values(df, "key", "code")):
        expected.setdefault(key, []).append(code)
    actual = concat_ordered(df, ["key"], "code", col("code"), ", ", "codes")
    assert dict(values(actual, "key", "codes")) == {
        key: ", ".join(codes) for key, codes in expected.items()
    }


@pytest.mark.parametrize("edges_per_batch", [3, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(
    spark, configure, edges_per_batch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", edges_per_batch)
    rng = random.Random(2)
    edges = [(node, node + 1) for node in range(600)] + [
        (-1, -node) for node in range(2, 300)
    ]
    edges += [tuple(rng.sample(range(1000, 1400), 2)) for _ in range(220)]
    labels = connected_components(
        spark.createDataFrame(
            pa.Table.from_pylist([{"a": a, "b": b} for a, b in edges])
        )
    )
    groups = {}
    for node, component in values(labels, "node", "component"):
        groups.setdefault(component, set()).add(node)
    assert set(map(frozenset, groups.values())) == brute_force.components(edges)


def test_skew_join_lets_aqe_split_hot_join_key(lopsided, configure):
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    joined = skew_join(lopsided, lopsided.groupBy("key").count(), "key").withColumn(
        "task", spark_partition_id()
    )
    assert (
        len(
            {
                task
                for key, task, *_ in values(joined, "key", "task", "id", "count")
                if key == 0
            }
        )
        > 1
    )


@pytest.mark.parametrize(
    "wanted",
    [[], [-(2**63), 5, 2**63 - 1], [*range(-300, -100), *range(9000, 9100)]],
    ids=len,
)
def test_range_predicate_matches_requested_values_and_excludes_gaps(spark, wanted):
    def make_id_df(ids):
        return spark.createDataFrame(
            pa.table({"id": pa.array([*ids, None], pa.int64())})
        )

    assert (
        values(
            make_id_df([*wanted, 0, 4000]).filter(
                build_range_predicate(make_id_df(wanted), "id")
            ),
            "id",
            by="id",
        )
        == wanted
    )


def test_broadcasts_only_within_size_limit(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", 1)

    def has_broadcast_hint(row_bytes: int) -> bool:
        df = broadcast_if_small(spark.range(1024), row_bytes)
        return "broadcast" in df._jdf.queryExecution().analyzed().toString()

    assert has_broadcast_hint(MAX_BROADCAST_BYTES // 1024) and not has_broadcast_hint(
        MAX_BROADCAST_BYTES // 1024 + 1
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    [first_file, *_] = staging.materialize(spark.range(3)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir", "streetgauge-") in first_file


def test_staging_scope_cleans_up_only_its_own_files(spark):
    def stage_file():
        return Path(urlparse(staging.materialize(spark.range(3)).inputFiles()[0]).path)

    unscoped_path, scoped_paths = stage_file(), []
    with staging.staging_scope():
        scoped_paths.append(stage_file())
        run_concurrently(spark, lambda: scoped_paths.append(stage_file()))
    assert [path.exists() for path in (unscoped_path, *scoped_paths)] == [
        True,
        False,
        False,
    ]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        staging.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
