"""Pushdown predicates that let a scan skip stored rows irrelevant to a small batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, unix_micros

MAX_RANGES = 64


def build_range_predicate(df: DataFrame, column: str) -> Column:
    """Build a predicate matching every non-null value of an integer or timestamp column, with few false positives.

    It uses plain ranges, which the Parquet reader checks against its statistics. Up to ``MAX_RANGES`` distinct
    values are matched exactly. Beyond that, values are grouped into equal-width buckets with one range each.
    """
    is_timestamp = dict(df.dtypes)[column] == "timestamp"
    value = unix_micros(column) if is_timestamp else col(column)
    non_null_df = df.select(value.cast("bigint").alias("value")).dropna()

    ranges = [
        (row.value, row.value) for row in non_null_df.distinct().take(MAX_RANGES + 1)
    ]
    if len(ranges) > MAX_RANGES:
        min_value, max_value = non_null_df.agg(F.min("value"), F.max("value")).first()
        bucket_width = (max_value - min_value) // MAX_RANGES + 1
        buckets = non_null_df.groupBy(expr(f"value div {bucket_width}")).agg(
            F.min("value"), F.max("value")
        )
        ranges = [row[1:] for row in buckets.collect()]

    to_literal = ("timestamp_micros({}L)" if is_timestamp else "{}L").format
    predicates = [
        f"{column} BETWEEN {to_literal(low)} AND {to_literal(high)}"
        for low, high in ranges
    ]
    return expr(" OR ".join(predicates) or "false")
