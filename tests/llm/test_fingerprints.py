import random

import pytest
from pyspark.sql.functions import col

from streetgauge.llm.fingerprints import (
    format_fingerprint,
    likeness,
    shared_marks,
    with_fingerprint,
)
from tests.llm.corpus import (
    documents,
    generate_text,
    make_corpus_df,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import values


def collect_fingerprints(spark, texts, **options):
    fingerprints = values(
        with_fingerprint(documents(spark, texts), **options), "fingerprint", by="doc_id"
    )
    return [
        [(entry["position"], entry["hash"]) for entry in fingerprint]
        for fingerprint in fingerprints
    ]


def compare_pairs(spark, pairs, compare_fn):
    pairs_df = with_fingerprint(
        make_corpus_df(
            spark, "documents", [(n, *pair) for n, pair in enumerate(pairs)]
        ),
        into="first",
    )
    pairs_df = with_fingerprint(pairs_df, "source", into="second")
    return values(
        pairs_df.withColumn("result", compare_fn(col("first"), col("second"))),
        "result",
        by="doc_id",
    )


@pytest.mark.parametrize(("gram_words", "window"), [(4, 8), (3, 5), (1, 2), (5, 7)])
def test_selects_rightmost_minimum_hash_in_each_window(spark, gram_words, window):
    # Use a two-word vocabulary to force frequent hash ties.
    texts = [
        " ".join(random.Random(length).choices("ab", k=length))
        for length in range(gram_words, 70)
    ]
    all_ngrams = collect_fingerprints(spark, texts, gram_words=gram_words, window=1)
    hash_by_ngram = {}
    for text, ngrams, fingerprint in zip(
        texts,
        all_ngrams,
        collect_fingerprints(spark, texts, gram_words=gram_words, window=window),
    ):
        assert len(ngrams) == len(text.split()) - gram_words + 1
        for position, ngram_hash in ngrams:
            assert (
                hash_by_ngram.setdefault(
                    tuple(text.split()[position : position + gram_words]), ngram_hash
                )
                == ngram_hash
            )
        windows = [
            ngrams[start : start + window]
            for start in range(max(1, len(ngrams) - window + 1))
        ]
        assert fingerprint == sorted(
            {
                min(window_ngrams, key=lambda ngram: (ngram[1], -ngram[0]))
                for window_ngrams in windows
            }
        )
    assert len(set(hash_by_ngram.values())) == len(hash_by_ngram)


def test_always_locates_overlap_at_guarantee_threshold(spark):
    pairs = [
        (
            f"{generate_text(f'a{n}', n)} {generate_text(n, 11)} x",
            f"{generate_text(f'b{n}', 20)} {generate_text(n, 11)} y",
        )
        for n in range(200)
    ]
    for start, matches in enumerate(compare_pairs(spark, pairs, shared_marks)):
        assert matches
        assert all(
            0 <= match["position"] - start == match["other_position"] - 20 <= 7
            for match in matches
        )


def test_similarity_reflects_overlap_ratio(spark):
    text = generate_text(0, 2000)
    other = generate_text(1, 2000)
    pairs = [
        (text, text.upper().replace(" ", ",\n")),
        (f"{text} {other}", text),
        (text, other),
        (None, "!"),
        ("", "a"),
    ]
    assert compare_pairs(spark, pairs, likeness) == pytest.approx(
        [1, 0.5, 0, 1, 0], abs=0.03
    )


def test_tokenizes_unspaced_scripts_by_character(spark):
    ideographs = "".join(chr(0x4E00 + offset) for offset in range(200))
    assert compare_pairs(spark, [(ideographs, ideographs[:100])], likeness)[
        0
    ] == pytest.approx(0.5, abs=0.15)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, " ... "),
        (3, "short"),
        (3, "short"),
        (None, "Short!"),
        (4, generate_text(0, 300_000)),
    ]
    docs_df = with_conflicting_columns(make_corpus_df(spark, "documents", rows))
    result_df = with_fingerprint(docs_df)
    assert result_df.columns == docs_df.columns and not uses_python_udf(result_df)
    null_id_fp, null_text_fp, blank_fp, short_fp, duplicate_fp, long_fp = values(
        result_df.withColumn("written", format_fingerprint(col("fingerprint"))),
        "written",
        by="doc_id",
    )
    assert (
        null_text_fp == blank_fp == ""
        and short_fp.startswith("0:")
        and short_fp == duplicate_fp == null_id_fp
    )
    assert int(long_fp.rpartition(" ")[2].partition(":")[0]) >= 300_000 - 11
    assert with_fingerprint(documents(spark, [])).count() == 0
