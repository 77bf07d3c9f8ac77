import random

import pytest
from pyspark.sql.functions import col, lit

from streetgauge.llm import jobs
from streetgauge.llm.learning import Calibration, sample_examples
from streetgauge.llm.quality import QualityModel
from streetgauge.llm.toxicity import ToxicityModel
from streetgauge.llm.toxicity_features import FEATURES, extract_features
from tests.llm.corpus import (
    documents,
    generate_text,
    make_corpus_df,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_records, values


def junk(seed: int) -> str:
    return " ".join(
        f"{word.upper()}!!! $$$" for word in generate_text(seed, 40).split()
    )


def abusive(seed: int) -> str:
    """Generate text containing a synthetic insult with a random suffix."""
    return f"{generate_text(seed, 30)} zorg{random.Random(seed).choice('abcdefg')}x {generate_text(-seed, 30)}"


def make_labelled_corpus(text_factory):
    """Return documents and labels. Every fourth document comes from ``text_factory``, with quality 0 and toxic 1."""
    docs = [(n, generate_text(n, 61) if n % 4 else text_factory(n)) for n in range(200)]
    return docs, [(n, int(n % 4 > 0), int(n % 4 == 0)) for n in range(200)]


def fit(spark, model, text_factory, **fit_params):
    docs, labels = make_labelled_corpus(text_factory)
    return model.fit(
        make_corpus_df(spark, "documents", docs),
        make_corpus_df(spark, "labels", labels),
        **fit_params,
    )


@pytest.fixture(scope="module")
def quality(spark):
    return fit(spark, QualityModel, junk)


@pytest.fixture(scope="module")
def toxicity(spark):
    return fit(spark, ToxicityModel, abusive, tree_count=5)


@pytest.mark.parametrize(
    ("job", "label"),
    [(jobs.quality_scores, "quality"), (jobs.toxicity_scores, "toxic")],
)
def test_holdout_has_high_per_class_recall_and_low_brier_score(
    spark, sample_data, job, label
):
    corpus_dir = str(sample_data / "sf0.1")
    rows = collect_records(
        job(spark, corpus_dir)
        .filter("held_out")
        .join(jobs.read_table(spark, corpus_dir, "labels"), "doc_id")
    )
    for label_value in (0, 1):
        predictions = [row["predicted"] for row in rows if row[label] == label_value]
        assert predictions.count(label_value) >= 0.9 * len(predictions) > 0
    assert sum((row["score"] - row[label]) ** 2 for row in rows) / len(rows) < 0.03


@pytest.mark.parametrize(
    ("job", "holdout", "odd_text"),
    [
        (jobs.quality_scores, jobs.QUALITY_HOLDOUT, junk),
        (jobs.toxicity_scores, jobs.TOXICITY_HOLDOUT, abusive),
    ],
)
def test_holdout_labels_and_source_column_do_not_leak_into_scores(
    spark, tmp_path_factory, job, holdout, odd_text
):
    docs, labels = make_labelled_corpus(odd_text)
    holdout_ids = set(
        values(
            make_corpus_df(spark, "labels", labels).filter(holdout.contains()), "doc_id"
        )
    )
    flipped_labels = [
        (
            (n, 1 - quality_label, 1 - toxic_label)
            if n in holdout_ids
            else (n, quality_label, toxic_label)
        )
        for n, quality_label, toxic_label in labels
    ]
    original_dir = write_corpus(
        tmp_path_factory.mktemp("first"), documents=docs, labels=labels
    )
    modified_dir = write_corpus(
        tmp_path_factory.mktemp("second"),
        documents=[(*row, "web") for row in docs],
        labels=flipped_labels,
    )
    assert values(job(spark, original_dir), "score", by="doc_id") == values(
        job(spark, modified_dir), "score", by="doc_id"
    )


def test_sample_examples_deduplicates_drops_invalid_rows_and_respects_limit(spark):
    docs = [
        (1, "copy"),
        (2, "copy"),
        (3, None),
        (4, ""),
        (5, "both"),
        (6, "unknown"),
        (None, "no id"),
        (7, "kept"),
    ]
    labels = [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 0),
        (5, 0),
        (5, 1),
        (6, None),
        (6, 2),
        (None, 1),
        (7, 0),
        (7, 0),
        (8, 1),
    ]
    examples = sample_examples(
        make_corpus_df(spark, "documents", docs),
        make_corpus_df(spark, "labels", labels),
        "quality",
        100,
        2,
    )
    assert values(examples, "text", "label", by="text") == [("copy", 1), ("kept", 0)]

    docs, labels = make_labelled_corpus(junk)
    limited_examples = sample_examples(
        make_corpus_df(spark, "documents", docs),
        make_corpus_df(spark, "labels", labels),
        "quality",
        30,
        2,
    )
    assert limited_examples.count() == 30


def test_calibration_matches_positive_rate_and_is_strictly_increasing(spark):
    scores_and_labels = [
        (0.2, 0.0),
        (0.4, 1.0),
        (0.5, 0.0),
        (0.5, 0.0),
        (0.6, 0.0),
        (0.8, 1.0),
    ]
    calibration = Calibration.fit(
        spark.createDataFrame(scores_and_labels, "raw double, label double")
    )
    scores = values(
        spark.range(11).withColumn("score", calibration(col("id") / 10)),
        "score",
        by="id",
    )
    assert scores == pytest.approx(
        [0, 0, 0, 0.125, 0.25, 0.25, 0.25, 0.625, 1, 1, 1], abs=0.001
    )
    assert scores == sorted(set(scores))


def test_toxicity_features_match_expected_values(spark):
    # These insults are synthetic test data.
    texts = ["YOU are an id10t, a zorgling!", "f*ol s.t.u.p.i.d nooo idiotic", ""]
    features = documents(spark, texts).withColumn(
        "all", extract_features(col("text"), ["idiot"], [["zorg"]], lit(0))
    )
    direct, obfuscated, empty = (
        dict(zip(FEATURES, row, strict=True))
        for row in values(features, "all", by="doc_id")
    )
    assert list(direct.values()) == pytest.approx(
        [2, 2, 2 / 6, 1 / 6, 1 / 6, 1 / 3, 3 / 29, 1 / 29, 2 / 29, 1 / 6, 0]
    )
    assert (obfuscated["lexicon_hits"], obfuscated["broken_word_rate"]) == (0, 0.3)
    assert not any(empty.values())


def test_learned_stems_generalise_to_unseen_and_obfuscated_forms(spark, toxicity):
    assert toxicity.learned_lexicon == ("zorg",)
    texts = [
        f"{generate_text(1000, 50)} {word}"
        for word in ("Zorgissimo", "z0rgax", "idiot", "azorg")
    ]
    assert values(toxicity.drop_toxic(documents(spark, texts)), "doc_id") == [3]


def test_toxicity_model_handles_edge_cases(spark, toxicity):
    long_text = generate_text(0, 300_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "zorgax"),
        (3, "zorgax"),
        (None, "fine"),
        (4, long_text),
        (5, f"{long_text} zorgax"),
    ]
    docs = with_conflicting_columns(make_corpus_df(spark, "documents", rows))
    assert toxicity.score(docs).columns == docs.columns
    assert values(toxicity.score(docs), "score", by="doc_id") == pytest.approx(
        [0, 0, 0, 1, 1, 0, 1], abs=0.01
    )
    non_toxic_rows = values(toxicity.drop_toxic(docs), "doc_id", "score", by="doc_id")
    assert non_toxic_rows == [(None, "extra"), (1, "extra"), (2, "extra"), (4, "extra")]
    assert toxicity.score(documents(spark, [])).count() == 0


def test_quality_model_handles_edge_cases(spark, quality):
    rows = [
        (1, None),
        (2, ""),
        (3, junk(1000)),
        (3, junk(1000)),
        (None, generate_text(1000, 60)),
        (4, generate_text(0, 300_000)),
    ]
    docs = with_conflicting_columns(make_corpus_df(spark, "documents", rows))
    assert quality.score(docs).columns == docs.columns
    clean_score, null_score, empty_score, junk_score, duplicate_score, long_score = (
        values(quality.score(docs), "score", by="doc_id")
    )
    assert (
        min(clean_score, long_score) > 0.9
        and null_score == empty_score == 0
        and junk_score == duplicate_score < 0.1
    )
    assert quality.score(documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    ("model", "score"), [(QualityModel, 0.5), (ToxicityModel, 0.0)]
)
def test_model_fitted_without_labels_returns_constant_score(spark, model, score):
    docs = documents(spark, ["idiot", generate_text(0, 50)])
    assert values(
        model.fit(docs, make_corpus_df(spark, "labels", [])).score(docs), "score"
    ) == [score, score]
