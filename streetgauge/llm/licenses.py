"""Detects licence text by n-gram matching and diagonal voting, using only built-in Spark functions."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_size,
    arrays_zip,
    bool_or,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    flatten,
    from_json,
    greatest,
    inline,
    lag,
    least,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from streetgauge.llm.columns import (
    ALPHANUMERIC,
    alphanumeric_words,
    document_key,
    text_or_empty,
)
from streetgauge.llm.license_templates import TEMPLATES, Template
from streetgauge.plans.sizes import broadcast_if_small, repartition_if_small

_POSTING_SCHEMA = "template int, label string, min_score double, length int, offset int, expected array<string>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    gram_words: int = 3,
    max_drift: int = 6,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words`` and the ``spans`` that match a template, sorted by position.

    Each n-gram of ``gram_words`` words is hashed and joined to an inverted index of the templates. A match votes for
    its diagonal: the document position minus the template offset. Insertions and deletions shift the diagonal, so
    diagonals within ``max_drift`` of each other are merged. Each merged span is then verified against the actual
    words, and its ``score`` is the fraction of the template matched in order.

    A span has ``start`` and ``end`` (zero-based word positions, end exclusive), the ``template`` index, ``label`` and
    ``score``. Overlapping spans are all reported. Null or empty text has no words and no spans. Rows with the same id
    and text are deduplicated, including those with null ids. Other columns are ignored. Text is never truncated, and
    empty input returns an empty DataFrame.
    """
    postings = _build_postings(templates, gram_words)
    ngram_sizes = sorted({len(posting["expected"]) for posting in postings}) or [1]

    # Keep each document's first row even if unmatched, so a single scan also reports documents without a licence.
    matches = (
        _explode_ngrams(docs, ngram_sizes)
        .join(_create_postings_df(docs.sparkSession, postings), "hash", "left")
        .filter("template IS NOT NULL OR coalesce(position, 0) = 0")
    )
    spans = _merge_diagonals(_find_candidate_diagonals(matches), max_drift).withColumn(
        "span", _verified_span()
    )
    accepted_span = when(col("span.score") >= col("min_score"), col("span"))
    return (
        spans.groupBy("document", "n_words")
        .agg(sort_array(collect_list(accepted_span)).alias("spans"))
        .select("document.doc_id", "n_words", "spans")
    )


def _build_postings(templates: Sequence[Template], gram_words: int) -> list[dict]:
    """Return one posting per template n-gram, with its offset. A template under ``gram_words`` words is one n-gram."""
    postings = []
    for index, template in enumerate(templates):
        words = re.findall(ALPHANUMERIC, template.text.encode().lower().decode())
        if not words or gram_words < 1:
            raise ValueError(
                f"The template {template.label!r} gives no gram of {gram_words} words."
            )
        metadata = {
            "template": index,
            "label": template.label,
            "min_score": template.min_score,
            "length": len(words),
        }
        for offset in range(max(1, len(words) - gram_words + 1)):
            postings.append(
                {
                    **metadata,
                    "offset": offset,
                    "expected": words[offset : offset + gram_words],
                }
            )
    return postings


def _create_postings_df(spark: SparkSession, postings: list[dict]) -> DataFrame:
    postings_array = from_json(
        lit(json.dumps(postings)), f"array<struct<{_POSTING_SCHEMA}>>"
    )
    postings_df = spark.range(1, numPartitions=1).select(inline(postings_array))
    return broadcast_if_small(
        postings_df.withColumn("hash", xxhash64(F.size("expected"), "expected")),
        row_bytes=256,
    )


def _explode_ngrams(docs: DataFrame, ngram_sizes: Sequence[int]) -> DataFrame:
    words_df = repartition_if_small(docs).select(
        document_key().alias("document"),
        alphanumeric_words(text_or_empty()).alias("words"),
    )
    field_names = [f"word{shift}" for shift in range(max(ngram_sizes))]
    shifted = [
        F.slice("words", shift + 1, F.size("words")).alias(name)
        for shift, name in enumerate(field_names)
    ]
    ngram = [col("gram")[name] for name in field_names]
    return words_df.select(
        "document",
        F.size("words").cast("bigint").alias("n_words"),
        posexplode_outer(arrays_zip(*shifted)).alias("position", "gram"),
    ).select(
        "document",
        "n_words",
        "position",
        array(*ngram).alias("found"),
        explode(
            array(*[xxhash64(lit(size), *ngram[:size]) for size in ngram_sizes])
        ).alias("hash"),
    )


_CANDIDATE_COLUMNS = (
    "document",
    "n_words",
    "template",
    "label",
    "min_score",
    "length",
    "width",
)


def _find_candidate_diagonals(matches: DataFrame) -> DataFrame:
    """Return diagonals with at least two votes, or one for a single-n-gram template or a document's first position."""
    is_exact_match = F.slice("found", 1, col("width")) == col("expected")
    return (
        matches.withColumns(
            {
                "width": array_size("expected"),
                "diagonal": col("position") - col("offset"),
            }
        )
        .groupBy(*_CANDIDATE_COLUMNS, "diagonal")
        .agg(
            collect_set(
                struct("position", "offset", is_exact_match.alias("is_true"))
            ).alias("votes"),
            bool_or(zeroifnull("position") == 0).alias("is_first"),
        )
        .filter("size(votes) >= 2 OR width = length OR is_first")
    )


def _merge_diagonals(diagonals: DataFrame, max_drift: int) -> DataFrame:
    """Merge nearby diagonals into spans, capping drift at half the template length to keep adjacent copies separate."""
    window = Window.partitionBy("document", "template").orderBy("diagonal")
    allowed_drift = expr(f"IF(min_score < 1, least({max_drift}, length div 2), 0)")
    is_span_start = col("diagonal") - lag("diagonal").over(window) > allowed_drift
    return (
        diagonals.repartition("document")
        .withColumn("opens_span", is_span_start)
        .withColumn("span_number", count_if("opens_span").over(window))
        .groupBy(*_CANDIDATE_COLUMNS, "span_number")
        .agg(sort_array(flatten(collect_list("votes"))).alias("votes"))
    )


def _verified_span() -> Column:
    """Build the span struct, scoring it by the template words that exact n-gram matches cover in order."""
    ngram_size = col("width")

    def update_coverage(acc: Column, vote: Column) -> Column:
        end_offset = vote["offset"] + ngram_size
        new_words = least(ngram_size, end_offset - acc["reach"])
        updated = struct(
            end_offset.alias("reach"), (acc["matched"] + new_words).alias("matched")
        )
        return when(vote["is_true"] & (new_words > 0), updated).otherwise(acc)

    matched_words = aggregate(
        "votes", expr("named_struct('reach', 0, 'matched', 0)"), update_coverage
    )["matched"]
    start = array_min("votes.position")
    end = array_max("votes.position") + ngram_size
    score = matched_words / greatest("length", end - start)
    return struct(
        start.alias("start"),
        end.alias("end"),
        "template",
        "label",
        score.alias("score"),
    )
