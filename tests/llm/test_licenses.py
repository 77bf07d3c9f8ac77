import pytest

from streetgauge.llm import jobs
from streetgauge.llm.license_templates import NOTICES, Template
from streetgauge.llm.licenses import scan_licenses
from tests.llm.corpus import (
    documents,
    generate_text,
    make_corpus_df,
    run_reference_sql,
    uses_python_udf,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, collect_records, values

NOTICE_WORDS = [f"w{i}" for i in range(30)]


def collect_license_spans(spark, texts, templates):
    spans_per_doc = values(
        scan_licenses(documents(spark, texts), templates), "spans", by="doc_id"
    )
    return [
        [(span["start"], span["end"], round(span["score"], 2)) for span in spans]
        for spans in spans_per_doc
    ]


def test_license_family_mentions_match_reference_sql(spark, sample_data):
    report_df = jobs.license_report(spark, str(sample_data / "sf0.01"))
    assert not uses_python_udf(report_df)
    assert_same_rows(
        report_df,
        run_reference_sql(sample_data / "sf0.01", "license_family_mentions"),
        ["labels", "score"],
    )


def test_matches_whole_words_with_ascii_only_case_folding(spark, tmp_path):
    texts = [
        "CC BY-NC, cc by; the MIT\nLicense",
        "submit license, apache licenses, gnu general license",
        "M\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}T license, émit license",
        "mit license",
        next(notice.text for notice in NOTICES if notice.label == "bsd"),
    ]
    report_df = jobs.license_report(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )
    assert values(report_df, *report_df.columns[1:], by="doc_id") == [
        (8, 3, 0, 6, "cc-by,mit", "cc-by,cc-by-nc,mit", 1.0),
        (7, 0, None, None, "", "", 0.0),
        (4, 0, None, None, "", "", 0.0),
        (2, 1, 0, 0, "mit", "mit", 1.0),
        (39, 0, None, None, "", "bsd", 1.0),
    ]


def test_merges_nearby_diagonals_and_verifies_word_order(spark):
    cases = {
        "exact": (["x", *NOTICE_WORDS, "x"], [(1, 31, 1.0)]),
        "two words added": (
            [*NOTICE_WORDS[:15], "x", "y", *NOTICE_WORDS[15:]],
            [(0, 32, 0.94)],
        ),
        "three words missing": (NOTICE_WORDS[:12] + NOTICE_WORDS[15:], [(0, 27, 0.9)]),
        "twice in a row": (NOTICE_WORDS + NOTICE_WORDS, [(0, 30, 1.0), (30, 60, 1.0)]),
        "halves too far apart": (
            [*NOTICE_WORDS[:15], *["x"] * 7, *NOTICE_WORDS[15:]],
            [],
        ),
        "halves swapped": (NOTICE_WORDS[15:] + NOTICE_WORDS[:15], []),
        "too little": (NOTICE_WORDS[:17], []),
    }
    actual = collect_license_spans(
        spark,
        [" ".join(words) for words, _ in cases.values()],
        [Template("own", " ".join(NOTICE_WORDS), 0.6)],
    )
    assert dict(zip(cases, actual)) == {
        name: spans for name, (_, spans) in cases.items()
    }


def test_supports_overlapping_matches_and_single_word_templates(spark):
    templates = [Template("echo", "la la"), Template("word", "unlicense")]
    assert collect_license_spans(spark, ["la la la unlicense"], templates) == [
        [(0, 2, 1.0), (1, 3, 1.0), (3, 4, 1.0)]
    ]
    with pytest.raises(ValueError, match="no gram"):
        scan_licenses(documents(spark, []), [Template("empty", "...")])


def test_handles_edge_case_rows(spark):
    long_text = f"{generate_text(0, 300_000)} apache license"
    rows = [
        (1, None),
        (2, ""),
        (3, "cc by"),
        (3, "cc by"),
        (3, "other"),
        (None, "cc by"),
        (None, "a b c"),
        (4, long_text),
    ]
    records = collect_records(
        scan_licenses(
            with_conflicting_columns(make_corpus_df(spark, "documents", rows))
        )
    )
    actual = sorted(
        (row["doc_id"] or 0, row["n_words"], [span["start"] for span in row["spans"]])
        for row in records
    )
    assert actual == [
        (0, 2, [0]),
        (0, 3, []),
        (1, 0, []),
        (2, 0, []),
        (3, 1, []),
        (3, 2, [0]),
        (4, 300_002, [300_000]),
    ]
    assert scan_licenses(documents(spark, [])).count() == 0
