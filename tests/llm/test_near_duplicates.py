import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode

from streetgauge.llm import jobs, near_duplicates
from streetgauge.llm.columns import ALPHANUMERIC, SPACE_SEPARATED
from streetgauge.llm.minhash import HammingIndex, sketch
from streetgauge.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from streetgauge.llm.word_hashes import hash_words
from tests.llm.corpus import (
    documents,
    mutate_text,
    generate_text,
    make_corpus_df,
    run_reference_sql,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, values


def brute_force_near_duplicates(texts, width, percent):
    tokenized = [split_words(text, SPACE_SEPARATED) for text in texts]
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(1, len(words) - width + 1))
            if words
        }
        for words in tokenized
    ]
    component_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            component_ids[a] != component_ids[b]
            and shingle_sets[a]
            and 100 * len(shingle_sets[a] & shingle_sets[b])
            >= percent * len(shingle_sets[a] | shingle_sets[b])
        ):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                low if component_id == high else component_id
                for component_id in component_ids
            ]
    return [
        (len(shingles), component_id, component_id == doc_id)
        for doc_id, (shingles, component_id) in enumerate(
            zip(shingle_sets, component_ids)
        )
    ]


@settings(deadline=None)
@given(
    st.lists(st.text("aAbÉé1 \t\0-\N{NO-BREAK SPACE}", max_size=40), min_size=1),
    st.booleans(),
)
def test_hashes_match_iff_words_are_equal(texts, alphanumeric):
    pattern = ALPHANUMERIC if alphanumeric else SPACE_SEPARATED
    (hashed_words,) = hash_words(pa.array(texts), pattern)
    tokenized = [split_words(text, pattern) for text in texts]
    assert np.diff(hashed_words.offsets).tolist() == [len(words) for words in tokenized]
    pairs = set(zip(sum(tokenized, []), hashed_words.hashes.tolist(), strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@pytest.mark.parametrize(
    "index", [HammingIndex(), HammingIndex(4, 0), HammingIndex(3, 2)], ids=str
)
def test_signatures_within_hamming_radius_share_a_key(spark, index):
    rng, signatures = np.random.default_rng(0), []
    original = rng.integers(0, 256, (index.chunks, 8), np.uint8)
    # Worst case: errors are spread evenly across chunks, so radius + 1 errors leave no matching chunk.
    for n_errors in [index.radius] * 100 + [index.radius + 1]:
        mutated = original.copy()
        positions = [rng.permutation(8) for _ in range(index.chunks)]
        chunk_order = rng.permutation(index.chunks)
        for i in range(n_errors):
            chunk = chunk_order[i % index.chunks]
            mutated[chunk, positions[chunk][i // index.chunks]] ^= rng.integers(
                1, 256, dtype=np.uint8
            )
        signatures.append(mutated.view(np.int64).ravel())
    rows = list(
        enumerate(np.array([original.view(np.int64).ravel(), *signatures]).tolist())
    )
    keyed_df = spark.createDataFrame(rows, "id int, own array<bigint>").withColumn(
        "keys", index.keys(col("own"))
    )
    original_keys, *mutated_keys = values(keyed_df, "keys", by="id")
    expected = [True] * 100 + [False]
    assert [bool(set(original_keys) & set(keys)) for keys in mutated_keys] == expected
    assert (
        index.share_key(original.view(np.int64).ravel(), np.array(signatures)).tolist()
        == expected
    )


def test_signature_distances_match_binomial_model_of_jaccard_similarity(spark):
    texts = [
        " ".join(f"p{pair}w{word + shift}" for word in range(90))
        for pair in range(500)
        for shift in (0, 10)
    ]
    signatures_df = documents(spark, texts).withColumn(
        "signature", sketch(col("text"), 1, 16)["signature"]
    )
    symbols = np.array(values(signatures_df, "signature", by="doc_id")).view(np.uint8)
    distances = (symbols[0::2] != symbols[1::2]).sum(axis=1)
    assert (distances.mean(), distances.std()) == pytest.approx(
        (128 * 0.2, (128 * 0.2 * 0.8) ** 0.5), abs=0.7
    )


@pytest.mark.parametrize("words", [3, 6])
def test_unrelated_short_texts_have_no_key_collisions(spark, words):
    index = HammingIndex()
    texts = [
        " ".join(f"w{doc_id}x{position}" for position in range(words))
        for doc_id in range(2000)
    ]
    sketches_df = documents(spark, texts).select(
        sketch(col("text"), 5, index.chunks).alias("sketch")
    )
    keys_df = sketches_df.select(explode(index.keys(col("sketch.signature"))))
    assert keys_df.distinct().count() == keys_df.count()


def test_duplicate_groups_match_reference_sql(spark, sample_data):
    expected = run_reference_sql(sample_data / "sf0.01", "near_duplicate_groups")
    assert_same_rows(
        jobs.duplicate_groups(spark, str(sample_data / "sf0.01")), expected
    )


@pytest.mark.parametrize(
    ("width", "percent", "tile_shingles", "crowd_size"),
    [
        (2, 80, 4000, 10_000),
        (5, 60, 2**18, 10_000),
        (2, 80, 2**18, 0),
        (5, 60, 2**18, 100),
    ],
)
def test_clusters_chains_and_boilerplate_match_brute_force(
    spark, as_if_large, width, percent, tile_shingles, crowd_size
):
    cluster = [
        mutate_text(generate_text("crowd", 60), n_edits, seed)
        for seed, n_edits in enumerate([0, 1, 2, 3, 4, 5, 6] * 30)
    ]
    variants = [mutate_text(text, 1, seed) for seed, text in enumerate(cluster[:70])]
    chain_words = generate_text("chain", 400).split()
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    boilerplate = [
        f"{generate_text('shared', 30)} {generate_text(seed, 2 + seed % 9)}"
        for seed in range(100)
    ]
    texts = [*cluster, *variants, *chain, *boilerplate]
    random.Random(0).shuffle(texts)
    docs_df = documents(spark, texts)
    groups_df = find_near_duplicates(
        docs_df,
        shingle_words=width,
        percent=percent,
        tile_shingles=tile_shingles,
        crowd_size=crowd_size,
    )
    assert values(
        groups_df, "n_shingles", "component_id", "kept", by="doc_id"
    ) == brute_force_near_duplicates(texts, width, percent)


def test_avoids_pairwise_comparison_of_templated_texts(spark, monkeypatch):
    original_tiles = near_duplicates._tiles
    row_counts = []

    def spy_on_tiles(candidates_df, tile_shingles):
        row_counts.append(candidates_df.count())
        return original_tiles(candidates_df, tile_shingles)

    monkeypatch.setattr(near_duplicates, "_tiles", spy_on_tiles)
    originals = [
        f"{generate_text('template', 100)} {generate_text(seed, 40)}"
        for seed in range(1000)
    ]
    texts = [
        *originals,
        *(mutate_text(text, 2, seed) for seed, text in enumerate(originals)),
    ]
    groups_df = find_near_duplicates(
        documents(spark, texts), shingle_words=2, crowd_size=50
    )
    assert values(groups_df, "component_id", by="doc_id") == [*range(1000)] * 2
    assert sum(row_counts) < len(texts) / 4


@pytest.mark.parametrize(("percent", "seed"), [(50, 0), (80, 1), (100, 2)])
def test_prefix_filter_has_no_false_negatives_across_set_sizes(spark, percent, seed):
    rng = random.Random(seed)
    shingle_sets = [set(rng.sample(range(12), rng.randint(1, 11))) for _ in range(300)]
    rows = [
        (node, len(shingles), list(shingles))
        for node, shingles in enumerate(shingle_sets)
    ]
    shingles_df = spark.createDataFrame(
        rows, "node bigint, n_shingles bigint, shingles array<bigint>"
    )
    keys = [set() for _ in shingle_sets]
    for node, key in values(
        near_duplicates._prefix_filter_postings(shingles_df, percent), "node", "key"
    ):
        keys[node].add(key)
    pairs = combinations(range(len(shingle_sets)), 2)
    similar_pairs = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= percent * len(shingle_sets[a] | shingle_sets[b])
    ]
    assert similar_pairs and all(keys[a] & keys[b] for a, b in similar_pairs)


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(spark):
    texts = [
        "a b c d e f",
        "A b\tc\nd e",
        "k l m n o",
        "k l m n",
        "é",
        "É",
        "Word",
        "word ",
        "word word",
        "",
        " ",
    ]
    groups_df = find_near_duplicates(documents(spark, texts), shingle_words=2)
    expected = [
        (5, 0),
        (4, 0),
        (4, 2),
        (3, 3),
        (1, 4),
        (1, 5),
        (1, 6),
        (1, 6),
        (1, 8),
        (0, 9),
        (0, 10),
    ]
    assert values(groups_df, "n_shingles", "component_id", by="doc_id") == expected


def test_handles_edge_case_rows(spark):
    long_text = generate_text(0, 200_000)
    rows = [
        (1, None),
        (2, None),
        (3, "twice"),
        (3, "twice"),
        (4, "twice"),
        (None, "twice"),
        (None, "twice"),
    ]
    rows += [
        (5, long_text),
        (6, mutate_text(long_text, 100, 0)),
        (7, "one text"),
        (7, "another text"),
    ]
    docs_df = with_conflicting_columns(make_corpus_df(spark, "documents", rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id", by="doc_id") == [None, None, 1, 2, 3, 5, 7]
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_lower_thresholds_increase_index_radius():
    radii = [
        HammingIndex.for_similarity(percent / 100).radius
        for percent in (100, 80, 70, 50)
    ]
    assert radii[:2] == [31, 31] and all(
        radius < next_radius for radius, next_radius in pairwise(radii[1:])
    )
    with pytest.raises(ValueError, match="too low"):
        HammingIndex.for_similarity(0.01)
