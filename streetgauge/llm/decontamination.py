"""Detect benchmark contamination in training documents by winnowing, a fingerprint join and seed-and-extend."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from streetgauge.llm.columns import (
    ALPHANUMERIC,
    alphanumeric_words,
    document_key,
    let,
    unique_column_name,
    text_or_empty,
)
from streetgauge.llm.udfs import text_udf
from streetgauge.llm.word_hashes import WordHashes, hash_words
from streetgauge.plans.sizes import broadcast_if_small, repartition_if_small
from streetgauge.plans.staging import materialize

_FINGERPRINTS_TYPE = "array<struct<hash: bigint, position: int, span: int>>"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, *, span_words: int = 10, gram_words: int = 6
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, the sorted matching ``item_ids`` and ``spans`` for each document.

    A word is a hit if it is part of ``span_words`` consecutive words that also occur in an item of ``benchmark``
    (``item_id``, ``text``), or part of a full match of a shorter item. Both sides are winnowed to the minimum hash of
    the ``gram_words``-word n-grams in each span. Identical spans select the same hash, so the fingerprint join has no
    false negatives. Each match is then extended to the full spans around it, which are joined on their words, so there
    are no false positives. Documents are never joined to individual items, so boilerplate shared by many items does
    not cause fan-out. ``spans`` holds the ranges of consecutive hits, with zero-based ``start`` and exclusive ``end``.

    Null text is treated as empty on both sides. Rows with the same id and text are deduplicated, including null ids.
    Duplicate item ids are listed once, and an item with a null id produces hits but is not listed. Other columns are
    ignored, and text is never truncated. Empty ``docs`` yields no rows, and an empty ``benchmark`` yields no hits.
    """
    word_counts, doc_passages, item_passages = _extended_matches(
        docs, benchmark, span_words, gram_words
    )
    hit_words = col("hit_words")

    def find_bounds(step: int) -> Column:
        return F.filter(
            hit_words,
            lambda position, i: ~get(hit_words, i + step).eqNullSafe(position + step),
        )

    spans = zip_with(
        find_bounds(-1),
        find_bounds(1),
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )
    return (
        word_counts.join(
            _find_overlaps(doc_passages, item_passages), "document", "left"
        )
        .withColumns(
            {name: coalesce(name, array()) for name in ("hit_words", "item_ids")}
        )
        .select(
            "document.doc_id",
            "n_words",
            size(hit_words).cast("bigint").alias("n_hit"),
            "item_ids",
            spans.alias("spans"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, span_words: int = 10, gram_words: int = 6
) -> DataFrame:
    """Return the rows for which ``find_contamination`` finds no hits, preserving the input schema."""
    _, doc_passages, item_passages = _extended_matches(
        docs, benchmark, span_words, gram_words
    )
    hits = doc_passages.join(
        materialize(item_passages.select("passage").distinct()), "passage", "left_semi"
    )
    key_col = unique_column_name(docs, "contaminated")
    contaminated = materialize(hits.select(col("document").alias(key_col)).distinct())
    return docs.join(
        broadcast_if_small(contaminated, row_bytes=96),
        document_key() == col(key_col),
        "left_anti",
    )


def _extended_matches(
    docs: DataFrame, benchmark: DataFrame, span_words: int, gram_words: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all documents' word counts, their passages around matching fingerprints, and the benchmark passages."""
    if not 1 <= gram_words <= span_words:
        raise ValueError("gram_words must be between 1 and span_words.")
    lookback = span_words - gram_words

    def with_context(fingerprints: Column) -> Column:
        """Attach to each fingerprint enough surrounding words to cover every span that contains its n-gram."""

        def add_context(words: Column, fingerprint: Column) -> Column:
            context_words = [
                get(words, fingerprint["position"] + offset)
                for offset in range(-lookback, span_words)
            ]
            return fingerprint.withField("context", array(*context_words))

        return let(
            alphanumeric_words(col("text")),
            lambda words: transform(fingerprints, lambda fp: add_context(words, fp)),
        )

    items = benchmark.select("item_id", text_or_empty().alias("text"))
    items = items.withColumn(
        "item_span", least(size(alphanumeric_words(col("text"))), lit(span_words))
    )
    span_lengths = sorted(
        {span_words, *items.agg(collect_set("item_span")).first()[0]} - {0}
    )
    winnowed = _winnow(col("text"), span_lengths, gram_words)
    span_fingerprints = F.filter("marks", lambda fp: fp["span"] == col("item_span"))
    item_fingerprints = materialize(
        items.withColumn("marks", winnowed["marks"]).select(
            "item_id", inline(with_context(span_fingerprints))
        )
    )

    texts = docs.select(document_key().alias("document"), text_or_empty().alias("text"))
    doc_seeds = _find_seeds(
        repartition_if_small(texts).select("document", winnowed.alias("winnowed")),
        item_fingerprints,
    )
    candidates = doc_seeds.filter("size(seeds) > 0").select("document", "seeds")
    seeds = texts.join(
        broadcast_if_small(candidates, 96 + 48 * size("seeds")), "document"
    ).select("document", inline(with_context(col("seeds"))))
    return (
        doc_seeds.drop("seeds"),
        _extend_seeds(seeds, lookback, gram_words),
        _extend_seeds(item_fingerprints, lookback, gram_words),
    )


def _find_seeds(winnowed: DataFrame, item_fingerprints: DataFrame) -> DataFrame:
    """Collect each document's benchmark-matching fingerprints, keeping its first row so unmatched documents remain."""
    item_hashes = broadcast_if_small(
        materialize(
            item_fingerprints.select("hash", lit(True).alias("is_known")).distinct()
        )
    )
    fingerprints = winnowed.select(
        "document",
        "winnowed.n_words",
        posexplode_outer("winnowed.marks").alias("at", "mark"),
    )
    return materialize(
        fingerprints.join(item_hashes, col("mark.hash") == col("hash"), "left")
        .filter("is_known OR coalesce(at, 0) = 0")
        .groupBy("document", "n_words")
        .agg(collect_set(when(col("is_known"), col("mark"))).alias("seeds"))
    )


def _extend_seeds(seeds: DataFrame, lookback: int, gram_words: int) -> DataFrame:
    """Explode each seed into every full span that contains its n-gram, adding ``passage`` and ``start``."""
    start_index = lookback - col("back")
    span = col("span")
    passage = array_join(F.slice("context", start_index + 1, span), " ")
    return (
        seeds.withColumn(
            "back", explode(sequence(lit(0), greatest(span - gram_words, lit(0))))
        )
        .filter(
            get("context", start_index).isNotNull()
            & get("context", start_index + span - 1).isNotNull()
        )
        .withColumns({"start": col("position") - col("back"), "passage": passage})
    )


def _find_overlaps(doc_passages: DataFrame, item_passages: DataFrame) -> DataFrame:
    """Return the contaminated documents with their sorted ``hit_words`` and ``item_ids``."""

    def collect_sorted_union(arrays: Column | str) -> Column:
        return sort_array(array_distinct(flatten(collect_set(arrays))))

    items_by_passage = materialize(
        item_passages.groupBy("passage").agg(
            sort_array(collect_set("item_id")).alias("item_ids")
        )
    )
    hit_words = collect_sorted_union(expr("sequence(start, start + span - 1)")).alias(
        "hit_words"
    )
    per_document = doc_passages.join(items_by_passage, "passage").groupBy("document")
    return materialize(
        per_document.agg(hit_words, collect_sorted_union("item_ids").alias("item_ids"))
    )


def _winnow(text: Column, span_lengths: Sequence[int], gram_words: int) -> Column:
    """Return a struct of the word count (``n_words``) and the fingerprints for each span length (``marks``)."""

    @text_udf(f"n_words bigint, marks {_FINGERPRINTS_TYPE}")
    def winnow(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_fingerprints(words, span_lengths, gram_words)
                for words in hash_words(texts, ALPHANUMERIC)
            ]
        )

    return winnow(text)


def _compute_fingerprints(
    words: WordHashes, span_lengths: Sequence[int], gram_words: int
) -> pa.StructArray:
    indices, hashes, lengths = map(
        np.concatenate,
        zip(*[_min_hash_ngrams(words, length, gram_words) for length in span_lengths]),
    )
    order = np.argsort(indices, kind="stable")
    offsets = np.searchsorted(indices[order], words.offsets)
    positions = (
        indices[order] - np.repeat(words.offsets[:-1], np.diff(offsets))
    ).astype(np.int32)
    fingerprints = pa.StructArray.from_arrays(
        [hashes[order], positions, lengths[order]], ["hash", "position", "span"]
    )
    field_arrays = [
        pa.array(np.diff(words.offsets)),
        pa.ListArray.from_arrays(offsets, fingerprints),
    ]
    return pa.StructArray.from_arrays(field_arrays, ["n_words", "marks"])


def _min_hash_ngrams(
    words: WordHashes, span_words: int, gram_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select each span's minimum-hash n-gram (rightmost on ties) and return start indices, hashes and span lengths."""
    ngram_hashes = words.grams(min(gram_words, span_words))
    min_hashes = ngram_hashes.copy()
    min_offsets = np.zeros(len(ngram_hashes), np.int32)
    for offset in range(1, span_words - gram_words + 1):
        min_offsets[:-offset][ngram_hashes[offset:] <= min_hashes[:-offset]] = offset
        np.minimum(
            min_hashes[:-offset], ngram_hashes[offset:], out=min_hashes[:-offset]
        )
    span_starts = np.flatnonzero(words.left_in_text() >= span_words)
    is_selected = np.zeros(len(ngram_hashes), bool)
    is_selected[span_starts + min_offsets[span_starts]] = True
    indices = np.flatnonzero(is_selected)
    return (
        indices,
        ngram_hashes[indices].view(np.int64),
        np.full(len(indices), span_words, np.int32),
    )
