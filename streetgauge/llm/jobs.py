"""Jobs that run the text operators on a corpus directory, each reporting on every row of its input table.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``pages``, each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
)

from streetgauge.llm.capture_index import index_captures
from streetgauge.llm.columns import text_or_empty
from streetgauge.llm.decontamination import find_contamination
from streetgauge.llm.html_text import extract_text
from streetgauge.llm.license_templates import FAMILY_NAMES, TEMPLATES
from streetgauge.llm.licenses import scan_licenses
from streetgauge.llm.mixing import Mix, cyclic_weights
from streetgauge.llm.near_duplicates import find_near_duplicates
from streetgauge.llm.quality import QualityModel
from streetgauge.llm.sharding import assign_shards
from streetgauge.llm.toxicity import ToxicityModel
from streetgauge.llm.warc import read_archives, write_archives
from streetgauge.plans.staging import new_scratch_path

SHARDS = 16


class Holdout(NamedTuple):
    """A hash-based split of documents whose labels are excluded from training and reserved for evaluation."""

    modulus: int
    remainder: int

    def contains(self) -> Column:
        checksum = crc32(col("doc_id").cast("string"))
        return (checksum % self.modulus).eqNullSafe(self.remainder)


QUALITY_HOLDOUT = Holdout(4, 2)
TOXICITY_HOLDOUT = Holdout(5, 0)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences detected in each document. The base columns cover only matches of licence family names."""

    def format_labels(spans_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{spans_col}.label")), ",")

    family_indices = [TEMPLATES.index(template) for template in FAMILY_NAMES]
    scanned = scan_licenses(read_table(spark, data_dir, "documents"), TEMPLATES)
    return scanned.withColumn(
        "base", F.filter("spans", lambda span: span["template"].isin(family_indices))
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.start").cast("bigint").alias("first_word"),
        array_max("base.start").cast("bigint").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("spans").alias("labels"),
        coalesce(array_max("spans.score"), lit(0.0)).alias("score"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document, with source weights cycling 1, 2, 3 and at most three epochs each."""
    docs = read_table(spark, data_dir, "documents")
    return Mix(docs, cyclic_weights(docs), shards=SHARDS).documents()


def quality_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.7
) -> DataFrame:
    """Predict the probability that each document is high quality, training on the labels outside the holdout."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    model = QualityModel.fit(docs, labels.filter(~QUALITY_HOLDOUT.contains()))
    return _to_predictions(model.score(docs), QUALITY_HOLDOUT, threshold)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and visible text of each page."""
    return extract_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "title", "text"
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the corpus labels outside the holdout."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    return ToxicityModel.fit(docs, labels.filter(~TOXICITY_HOLDOUT.contains()))


def toxicity_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.5
) -> DataFrame:
    """Predict the probability that each document is toxic."""
    scored = toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return _to_predictions(scored, TOXICITY_HOLDOUT, threshold)


def shard_manifest(
    spark: SparkSession, data_dir: str, *, shards: int = SHARDS
) -> DataFrame:
    """Return each document's shard and slot, with a checksum of its text.

    Shards are balanced by bytes. Adding a shard rebalances all of them, so ``grown_shard`` is always null.
    """
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_crc32", crc32(text_or_empty())
    )
    return assign_shards(docs, shards).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def duplicate_groups(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 2, percent: int = 80
) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(
        docs, shingle_words=shingle_words, percent=percent
    ).drop("n_rows")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, with a digest of the matching item ids."""
    overlaps = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def archive_pages(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Write all pages as WARC files to a new ``folder`` (a scratch path by default), then read back and index them."""
    folder = folder or new_scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    return index_captures(read_archives(spark, folder)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "position",
        "url_key",
        "capture_number",
        "n_captures",
    )


def _to_predictions(scored: DataFrame, holdout: Holdout, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        holdout.contains().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
