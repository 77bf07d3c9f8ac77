from collections import Counter
from fractions import Fraction

import pytest

from streetgauge.llm import jobs
from streetgauge.llm.mixing import Mix, cyclic_weights
from tests.llm.corpus import generate_text, make_corpus_df, with_conflicting_columns
from tests.support import collect_records, values


def corpus(spark, **sizes_by_source):
    rows = [
        (source, size)
        for source, doc_sizes in sizes_by_source.items()
        for size in doc_sizes
    ]
    return make_corpus_df(
        spark,
        "documents",
        [(n, generate_text(n, size), source) for n, (source, size) in enumerate(rows)],
    )


def make_weights_df(spark, rows):
    return spark.createDataFrame(rows, "source string, weight double")


def sum_by_source(mix, column):
    totals = Counter()
    for source, amount in values(mix.documents(), "source", column):
        totals[source] += amount
    return totals


@pytest.fixture(scope="module")
def mix(spark):
    docs_df = corpus(spark, a=[7] * 100, b=[13] * 20, c=[10] * 4)
    return Mix(
        docs_df,
        make_weights_df(spark, [("a", 1.0), ("b", 3.0), ("c", 4.0)]),
        shards=4,
        blocks_per_shard=25,
    )


def test_redistributes_small_source_shortfall_by_weight(mix):
    assert dict(values(mix.documents(), "source", "target")) == {
        "a": 220,
        "b": 660,
        "c": 120,
    }
    assert sum_by_source(mix, "taken") == {"a": 220, "b": 660, "c": 120}


def test_quotas_match_sequential_block_allocation(mix):
    targets = {"a": 220, "b": 660, "c": 120}
    allocated = Counter()
    expected = Counter()
    for block in range(100):
        next_source = max(
            targets,
            key=lambda source: Fraction(targets[source], 2 * allocated[source] + 1),
        )
        allocated[next_source] += 1
        expected[block // 25, next_source] += 1
    assert {
        (row["shard"], row["source"]): row["blocks"]
        for row in collect_records(mix.quotas())
    } == expected


def test_pieces_fill_all_blocks_and_sum_to_sampled_tokens(mix):
    pieces = collect_records(mix.pieces().orderBy("block", "offset"))
    tokens_by_doc = Counter()
    tokens_by_block = Counter()
    sizes = dict(values(mix.documents(), "doc_id", "size"))
    for piece in pieces:
        assert piece["offset"] == tokens_by_block[piece["block"]]
        assert (
            0
            <= piece["first_token"]
            < piece["first_token"] + piece["tokens"]
            <= sizes[piece["doc_id"]]
        )
        tokens_by_block[piece["block"]] += piece["tokens"]
        tokens_by_doc[piece["doc_id"]] += piece["tokens"]
    assert tokens_by_block == dict.fromkeys(range(100), mix.block_tokens)
    assert tokens_by_doc == Counter(dict(values(mix.documents(), "doc_id", "taken")))


def test_exhausts_each_source_before_repeating_and_rows_match_plan(mix):
    plan = collect_records(mix.documents())
    for source in "abc":
        epochs = [row["taken"] / row["size"] for row in plan if row["source"] == source]
        assert max(epochs) - min(epochs) <= 1
    copies = {row["doc_id"]: int(row["taken"] / row["size"] + 0.5) for row in plan}
    assert Counter(values(mix.rows(), "doc_id")) == Counter(copies)


def test_sampling_depends_on_seed_not_partitioning(spark, mix):
    docs_df = corpus(spark, a=[7] * 100, b=[13] * 20, c=[10] * 4).repartition(5)
    weights_df = make_weights_df(spark, [("a", 1.0), ("b", 3.0), ("c", 4.0)])
    same_seed_df, other_seed_df = (
        Mix(docs_df, weights_df, shards=4, blocks_per_shard=25, seed=seed).documents()
        for seed in (0, 1)
    )
    assert values(same_seed_df, "taken", by="doc_id") == values(
        mix.documents(), "taken", by="doc_id"
    )
    assert values(other_seed_df, "taken", by="doc_id") != values(
        mix.documents(), "taken", by="doc_id"
    )


def test_source_mix_meets_targets_within_tolerance(spark, sample_data):
    rows = collect_records(jobs.source_mix(spark, str(sample_data / "sf0.01")))
    sizes = Counter()
    sampled_tokens = Counter()
    for row in rows:
        assert row["taken"] <= 3 * row["size"]
        sizes[row["source"]] += row["size"]
        sampled_tokens[row["source"]] += row["taken"]

    uncapped_weights = {source: 1 + i % 3 for i, source in enumerate(sorted(sizes))}
    targets = {}
    while True:
        tokens_per_weight = (sizes.total() - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        capped_sources = [
            source
            for source, weight in uncapped_weights.items()
            if weight * tokens_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            break
        targets |= {
            source: 3 * sizes[source]
            for source in capped_sources
            if uncapped_weights.pop(source)
        }
    targets |= {
        source: weight * tokens_per_weight
        for source, weight in uncapped_weights.items()
    }
    assert {row["source"]: row["target"] for row in rows} == pytest.approx(targets)
    assert sampled_tokens == pytest.approx(targets, abs=10)


def test_approximates_targets_with_more_sources_than_blocks(spark):
    docs_df = corpus(spark, **{f"site{i:03d}": [100, 200] for i in range(300)})
    mix = Mix(docs_df, cyclic_weights(docs_df), shards=2, blocks_per_shard=10)
    expected = {f"site{i:03d}": 150 * (1 + i % 3) for i in range(300)}
    assert sum_by_source(mix, "taken") == pytest.approx(expected, abs=10)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "é"),
        (2, "", "Z"),
        (3, "a b", None),
        (3, "a b", None),
        (None, "c d", "a"),
    ]
    docs_df = with_conflicting_columns(
        make_corpus_df(
            spark, "documents", [*rows, (4, generate_text(0, 200_000), "unweighted")]
        )
    )
    assert dict(cyclic_weights(docs_df).collect()) == {
        "Z": 1,
        "a": 2,
        "unweighted": 3,
        "é": 1,
        None: 2,
    }

    weight_rows = [
        (None, 1.0),
        ("a", 0.5),
        ("a", 0.5),
        ("Z", 1.0),
        ("é", None),
        ("unweighted", -1.0),
        ("absent", 1.0),
    ]
    mix = Mix(docs_df, make_weights_df(spark, weight_rows))
    expected = [(None, 2, 6), (1, 0, 0), (2, 0, 0), (3, 4, 12), (4, 200_000, 0)]
    assert values(mix.documents(), "doc_id", "size", "taken", by="doc_id") == expected
    assert mix.rows().columns == docs_df.columns
    assert Counter(values(mix.rows(), "doc_id")) == {None: 3, 3: 6}


def test_handles_empty_input(spark):
    docs_df = corpus(spark)
    mix = Mix(docs_df, cyclic_weights(docs_df))
    assert [df.count() for df in (mix.documents(), mix.pieces(), mix.rows())] == [
        0,
        0,
        0,
    ]
