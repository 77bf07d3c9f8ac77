from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    mutate_text,
    generate_text,
    make_corpus_df,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import values

BENCHMARK_ITEM = generate_text("item", 15)
TOXIC, COPY, NEAR_COPY, LEAK = 200, 201, 202, 203


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    """Write a corpus of clean, toxic, duplicate and contaminated documents.

    Sources a, b and c have 20, 40 and 60 clean documents, matching their mixing weights. The toxic term is made up.
    """
    clean_rows = [(n, generate_text(n, 100), "abbccc"[n % 6]) for n in range(120)]
    toxic_rows = [
        (n, f"{generate_text(n, 99)} zorgax", "a") for n in [*range(120, 160), TOXIC]
    ]
    injected_rows = [
        (COPY, generate_text(0, 100), "b"),
        (NEAR_COPY, mutate_text(generate_text(1, 100), 1, 0), "c"),
        (LEAK, f"x {BENCHMARK_ITEM}", "a"),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[*clean_rows, *toxic_rows, *injected_rows],
        labels=[(n, 1, int(n >= 120)) for n in range(160)],
        benchmark=[(1, BENCHMARK_ITEM)],
    )


def test_keeps_and_shards_only_clean_documents(spark, corpus):
    result = values(
        corpus_pipeline.run(spark, corpus),
        "doc_id",
        "text",
        "shard",
        "slot",
        by="doc_id",
    )
    assert [(doc_id, text) for doc_id, text, *_ in result] == [
        (n, generate_text(n, 100)) for n in range(120)
    ]
    rows_per_shard = Counter(shard for *_, shard, _ in result)
    assert [row[2:] for row in result] == [
        (shard, slot) for shard in range(16) for slot in range(rows_per_shard[shard])
    ]


# Expected doc_ids from each stage for the edge-case rows below.
EDGE_CASE_RESULTS = {
    "toxicity": [None, 1, 2, 3, 3, 4],
    "near_duplicates": [None, 1, 2, 3, 4],
    "decontamination": [None, 1, 2, 3, 3, 4],
    "mixing": [None] * 3 + [3] * 6 + [4],
    "sharding": [None, 1, 2, 3, 3, 4],
}


@pytest.mark.parametrize(
    ("name", "step"), corpus_pipeline.STAGES, ids=EDGE_CASE_RESULTS
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, corpus, name, step):
    rows = [
        (1, None, "a"),
        (2, "", None),
        (3, "a tie", "a"),
        (3, "a tie", "a"),
        (None, "a text without id", None),
    ]
    docs_df = with_conflicting_columns(
        make_corpus_df(spark, "documents", [*rows, (4, generate_text(0, 200_000), "b")])
    )
    result_df = step(spark, docs_df, corpus)
    assert sorted(result_df.columns) == sorted(docs_df.columns)
    assert values(result_df, "doc_id", "score", by="doc_id") == [
        (doc_id, "extra") for doc_id in EDGE_CASE_RESULTS[name]
    ]
    assert step(spark, documents(spark, []), corpus).count() == 0
