"""Incremental load support: identify new records when a landing directory is reloaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, expr

from streetgauge.plans.staging import materialize


def split_new_and_existing(
    incoming_df: DataFrame,
    stored_df: DataFrame,
    keys: list[str],
    count_filter: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the incoming rows that are not yet stored, and the stored rows that match an incoming key.

    Rows with the same key are exact duplicates, and each counts as a separate delivery: three incoming and one
    stored yield two new rows. If a delivery is stored as several rows, ``count_filter`` selects the one to count.
    """
    stored_count = count("*") if count_filter is None else count_if(count_filter)
    matched_keys = materialize(
        incoming_df.groupBy(keys)
        .count()
        .join(stored_df.groupBy(keys).agg(stored_count.alias("stored")), keys)
        .select(*keys, expr("count - stored").alias("_missing"))
    )
    new_duplicates = (
        incoming_df.join(matched_keys.filter("_missing > 0"), keys)
        .dropDuplicates(keys)
        .withColumn("_missing", expr("explode(sequence(1, _missing))"))
    )
    new_df = incoming_df.join(matched_keys, keys, "left_anti").unionByName(
        new_duplicates.drop("_missing")
    )
    return new_df, stored_df.join(matched_keys, keys, "left_semi")
