"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage processes the full output of the previous stage. Text is never truncated or modified, extra columns pass
through regardless of their names, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from streetgauge.llm.decontamination import drop_contaminated
from streetgauge.llm.jobs import SHARDS, read_table, toxicity_model
from streetgauge.llm.mixing import Mix, cyclic_weights
from streetgauge.llm.near_duplicates import drop_near_duplicates
from streetgauge.llm.sharding import assign_shards, write_shards
from streetgauge.plans.staging import new_scratch_path, staging_scope
from streetgauge.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the corpus labels.

    Rows with null or empty text are kept. Filtering depends only on the text, so duplicate rows get the same result
    and IDs may be null.
    """
    return toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest ID in each near-duplicate cluster.

    Documents are clustered using an 80% similarity threshold on five-word shingles. Rows with no words or a null ID
    are excluded from clustering and kept. Rows that share an ID are deduplicated to a single row.
    """
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full.

    Rows with null or empty text are kept. Filtering depends only on the text, so duplicate rows get the same result
    and IDs may be null.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match source weights that cycle through 1, 2, 3.

    The null source is assigned its weight last. Documents with no words contribute nothing to the mix and are dropped.
    Duplicate rows are kept or dropped together. Upsampled copies keep their original ID, and IDs may be null.
    """
    return Mix(docs, cyclic_weights(docs), shards=SHARDS).rows()


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` to every row, including duplicates, overwriting those columns if present."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline stages in order on the corpus documents.

    Each stage's output is written to the shared directory under the stage name and read back. A stage's intermediate
    data is cleaned up as soon as the stage finishes.
    """
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        stage_path = new_scratch_path(spark, stage_name)
        with staging_scope():
            stage_fn(spark, docs, sf_dir).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn a corpus into training shards.")
    parser.add_argument(
        "corpus",
        help="a folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the shards")
    folders = parser.parse_args()
    write_shards(run(build_session(), folders.corpus), folders.output)
