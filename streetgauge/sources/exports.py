"""JSON Lines report exports for the dashboard."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, to_json

from streetgauge.functions.clock import ISO_TIMESTAMP_OPTIONS
from streetgauge.sources.files import Folder

log = logging.getLogger(__name__)

SUMMARY_FILE = "_summary.json"


def camel_case(name: str) -> str:
    first, *rest = name.split("_")
    return first + "".join(word.capitalize() for word in rest)


def to_json_object(*columns: Column | str) -> Column:
    """Serialise the columns as a JSON object, including null fields."""
    return to_json(
        struct(*columns), {**ISO_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"}
    )


def to_camel_case_json(columns: Iterable[str]) -> Column:
    """Serialise the columns with ``to_json_object``, using camelCase field names."""
    return to_json_object(*[col(name).alias(camel_case(name)) for name in columns])


def write_lines(df: DataFrame, line_col: Column | str, path: str) -> int:
    """Write one line per row to a new directory, record the line count in a summary file, and return it.

    Sorted rows keep their order when the part files are read in name order.
    """
    df.select(line_col).write.text(path)
    count = df.sparkSession.read.text(path).count()
    Folder(df.sparkSession, path).publish_json(SUMMARY_FILE, {"count": count})
    log.info("Wrote %d records to %s", count, path)
    return count


def export_json(report: DataFrame, path: str) -> int:
    """Write a report as JSON Lines with camelCase field names and return the number of records."""
    return write_lines(report, to_camel_case_json(report.columns), path)
