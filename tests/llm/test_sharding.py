import zlib
from collections import Counter

from pyspark.sql.functions import col

from streetgauge.llm import jobs
from streetgauge.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    documents,
    make_corpus_df,
    run_reference_sql,
    uses_python_udf,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, values


def test_manifest_matches_reference_sql_and_is_balanced(spark, sample_data):
    manifest_df = jobs.shard_manifest(spark, str(sample_data / "sf0.01"))
    assert not uses_python_udf(manifest_df)
    assert_same_rows(
        manifest_df,
        run_reference_sql(sample_data / "sf0.01", "byte_balanced_shards"),
        ["text_crc32"],
    )

    assignments = values(manifest_df, "shard", "size")
    shard_bytes = Counter()
    for shard, size in assignments:
        shard_bytes[shard] += size
    assert max(
        abs(shard_bytes[shard] - shard_bytes.total() / 16) for shard in range(16)
    ) <= max(size for _, size in assignments)


def test_sizes_and_checksums_use_utf8_bytes(spark, tmp_path):
    manifest_df = jobs.shard_manifest(
        spark, write_corpus(tmp_path, documents=enumerate(["é", "", None])), shards=2
    )
    expected = [(3, zlib.crc32("é".encode()), 0, 0), (1, 0, 1, 0), (1, 0, 1, 1)]
    assert (
        values(manifest_df, "size", "text_crc32", "shard", "slot", by="doc_id")
        == expected
    )


def test_shards_round_trip_through_parquet(spark, tmp_path, as_if_large):
    texts = [f"{i:03d}" for i in range(600)]
    write_shards(assign_shards(documents(spark, texts), 3), str(tmp_path / "shards"))
    actual = values(
        spark.read.parquet(str(tmp_path / "shards")),
        "shard",
        "slot",
        "text",
        by="doc_id",
    )
    assert actual == [(*divmod(i, 200), text) for i, text in enumerate(texts)]


def test_balances_shards_with_skewed_sort_key(spark):
    sharded_df = assign_shards(
        documents(spark, ["b", "a", "b"] * 200), 3, order=col("text")
    )
    counts = Counter(values(sharded_df, "shard", "text"))
    assert counts == {(0, "a"): 200, (1, "b"): 200, (2, "b"): 200}


def test_handles_edge_case_rows(spark):
    rows = [
        (5, "tie"),
        (5, "tie"),
        (5, "t"),
        (None, "abc"),
        (-1, None),
        (9, "x" * 3_000_000),
    ]
    docs_df = with_conflicting_columns(make_corpus_df(spark, "documents", rows))
    sharded_df = assign_shards(docs_df, 4)
    assert sorted(sharded_df.columns) == sorted(docs_df.columns)
    assert sorted(values(sharded_df, "shard", "slot", "doc_id", "size", "given")) == [
        (0, 0, None, 4, "extra"),
        (0, 1, -1, 1, "extra"),
        (0, 2, 5, 2, "extra"),
        (0, 3, 5, 4, "extra"),
        (0, 4, 5, 4, "extra"),
        (2, 0, 9, 3_000_001, "extra"),
    ]
    assert assign_shards(documents(spark, []), 4).count() == 0
