import hashlib
import random

import pytest

from streetgauge.llm import jobs
from streetgauge.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    documents,
    generate_text,
    make_corpus_df,
    run_reference_sql,
    with_conflicting_columns,
    split_words,
    write_corpus,
)
from tests.support import assert_same_rows, values


def brute_force_contamination(text, items, span_words):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item_words = split_words(item)
        width = min(span_words, len(item_words))
        ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
        }
        for start in range(len(words) - width + 1 if width else 0):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    starts = sorted(hit_positions - {pos + 1 for pos in hit_positions})
    ends = sorted({pos + 1 for pos in hit_positions} - hit_positions)
    return (
        len(words),
        len(hit_positions),
        sorted(matched_ids),
        [{"start": start, "end": end} for start, end in zip(starts, ends)],
    )


def test_contamination_report_matches_reference_sql(spark, sample_data):
    expected = run_reference_sql(sample_data / "sf0.01", "benchmark_overlap")
    assert_same_rows(
        jobs.contamination_report(spark, str(sample_data / "sf0.01")), expected
    )


@pytest.mark.parametrize(("span", "gram"), [(10, 6), (8, 2), (7, 7)])
def test_matches_brute_force_on_two_word_vocabulary(spark, as_if_large, span, gram):
    rng = random.Random(span)
    texts = [" ".join(rng.choices("ab", k=length)) for length in range(150)]
    items = list(
        enumerate(
            " ".join(rng.choices("ab", k=length))
            for length in (0, 5, 6, 7, 9, 10, 11, 25, 40)
        )
    )
    benchmark_df = make_corpus_df(spark, "benchmark", items)
    result_df = find_contamination(
        documents(spark, texts), benchmark_df, span_words=span, gram_words=gram
    )
    expected = [brute_force_contamination(text, items, span) for text in texts]
    assert (
        values(result_df, "n_words", "n_hit", "item_ids", "spans", by="doc_id")
        == expected
    )


def test_flags_ten_word_overlap_but_not_nine(spark, tmp_path):
    item_words = [f"w{i}" for i in range(20)]
    texts = [
        ", ".join(item_words[3:13]).upper(),
        " ".join(item_words[3:12]),
        f"x {' '.join(item_words)} solo",
        "solos",
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=enumerate(texts),
        benchmark=[(9, " ".join(item_words)), (10, "Solo!")],
    )
    digests = [
        hashlib.sha256(item_ids).hexdigest() for item_ids in (b"9", b"", b"10,9", b"")
    ]
    report_df = jobs.contamination_report(spark, corpus_dir)
    assert values(report_df, *report_df.columns[1:], by="doc_id") == [
        (10, 10, 1, digests[0], True),
        (9, 0, 0, digests[1], False),
        (22, 21, 2, digests[2], True),
        (1, 0, 0, digests[3], False),
    ]


def test_common_phrase_does_not_cause_join_explosion(spark):
    def make_common_phrase_df(id_column: str, count: int, prefix_sql: str, suffix: str):
        text_expr = f"concat({prefix_sql}, ' which of the following statements is most likely true {suffix}', id) AS text"
        return spark.range(count).selectExpr(f"id AS {id_column}", text_expr)

    # A pairwise join would need 400 million comparisons. Only the first three documents share a prefix with an item.
    docs_df = make_common_phrase_df("doc_id", 20_000, "IF(id < 3, 'q', 'd'), id", "e")
    result_df = find_contamination(
        docs_df, make_common_phrase_df("item_id", 20_000, "'q', id", "r")
    )
    assert result_df.count() == 20_000
    hits = values(
        result_df.filter("n_hit > 0"), "doc_id", "n_hit", "item_ids", by="doc_id"
    )
    assert hits == [(0, 10, [0]), (1, 10, [1]), (2, 10, [2])]


def test_reports_all_items_sharing_an_instruction(spark):
    instruction = generate_text("instruction", 14)
    benchmark_df = make_corpus_df(
        spark,
        "benchmark",
        [(item_id, f"{instruction} {item_id}") for item_id in range(300)],
    )
    result_df = find_contamination(
        documents(spark, [f"x {instruction} y", f"{instruction} 7", "clean"]),
        benchmark_df,
    )
    assert values(result_df, "n_hit", "item_ids", by="doc_id") == [
        (14, [*range(300)]),
        (15, [*range(300)]),
        (0, []),
    ]


def test_handles_edge_case_rows(spark):
    item = generate_text("item", 12)
    rows = [
        (1, None),
        (2, ""),
        (3, item),
        (3, item),
        (3, "clean"),
        (None, item),
        (None, "clean"),
        (4, "no id"),
    ]
    docs_df = with_conflicting_columns(
        make_corpus_df(
            spark, "documents", [*rows, (5, f"{generate_text(0, 300_000)} {item}")]
        )
    )
    benchmark_df = with_conflicting_columns(
        make_corpus_df(
            spark, "benchmark", [(1, item), (1, item), (2, None), (None, "no id")]
        )
    )
    assert values(
        find_contamination(docs_df, benchmark_df).orderBy("doc_id", "n_hit"),
        "doc_id",
        "n_hit",
        "item_ids",
    ) == [
        (None, 0, []),
        (None, 12, [1]),
        (1, 0, []),
        (2, 0, []),
        (3, 0, []),
        (3, 12, [1]),
        (4, 2, []),
        (5, 12, [1]),
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert values(clean_df, "doc_id", "text", by="doc_id") == [
        (None, "clean"),
        (1, None),
        (2, ""),
        (3, "clean"),
    ]


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_contamination(
            documents(spark, []), make_corpus_df(spark, "benchmark", [(1, "a")])
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            documents(spark, ["a"]), make_corpus_df(spark, "benchmark", [])
        ).count()
        == 1
    )
