"""Ingestion of nested registry and event documents from JSON Lines files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline, lit, when, xxhash64

from streetgauge.functions.text import is_blank
from streetgauge.plans.staging import materialize
from streetgauge.sources.schemas import REJECTED_DOCUMENT, Layout
from streetgauge.sources.table import Batch
from streetgauge.sources.warehouse import Warehouse

_JSON_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt", "timeZone": "UTC"}


def read_documents(spark: SparkSession, path: str, spec: Layout) -> DataFrame:
    """Parse the documents at ``path`` with the table's schema, keeping the raw line as ``document``.

    ``reason`` is null for a valid document, ``malformed`` for a line that does not match the schema, and
    ``no_time`` for a time-series document with no timestamp.
    """
    lines = spark.read.text(path).toDF("document").filter(~is_blank(col("document")))
    parsed = from_json("document", f"{spec.ddl}, _corrupt string", _JSON_OPTIONS)
    reason = when(col("_corrupt").isNotNull(), "malformed")
    if spec.day_column:
        reason = reason.when(col(spec.day_column).isNull(), "no_time")
    return (
        lines.select("document", inline(array(parsed)))
        .withColumn("reason", reason)
        .drop("_corrupt")
    )


def load_documents(warehouse: Warehouse, path: str, spec: Layout) -> None:
    """Append valid documents to their collection and quarantine the rest with a rejection reason.

    The load is idempotent: reloading the same content adds no rows.
    """
    documents = read_documents(warehouse.spark, path, spec)
    is_rejected = col("reason").isNotNull()
    documents = materialize(
        documents.withColumns(
            {
                "checksum": xxhash64("document"),
                "document": when(is_rejected, col("document")),
            }
        )
    )
    batch = Batch.of(f"load-{spec.name}", documents.select("checksum"))
    rejected_df = documents.filter(is_rejected).withColumn("collection", lit(spec.name))
    warehouse.table(REJECTED_DOCUMENT).append(rejected_df, batch)
    warehouse.table(spec).append(documents.filter(~is_rejected), batch)
