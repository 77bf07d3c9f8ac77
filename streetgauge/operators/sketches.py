"""Approximate aggregations using mergeable sketches, whose size does not grow with the group size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    when,
)

from streetgauge.functions import moments
from streetgauge.functions.clock import utc_date
from streetgauge.operators.rollups import CITY_TYPE_KEYS
from streetgauge.plans.joins import aggregate_with_lookup

# Sketch sizes. They give a rank error of about 0.15%, a distinct-count error of about 0.6%, and a frequency
# error of at most 0.04% of the total.
QUANTILE_SKETCH_K = 2_000
DISTINCT_SKETCH_BITS = 15
FREQUENT_ITEMS_TRACKED = 10_000


def estimate_value_percentiles(
    readings: DataFrame, sensors: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate reading percentiles per city and type. Each estimate is an observed value at full precision."""
    sketch_agg = kll_sketch_agg_bigint(
        moments.to_fixed_point("reading_value"), QUANTILE_SKETCH_K
    ).alias("sketch")
    merge_agg = kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_K).alias("sketch")
    quantiles = kll_sketch_get_quantile_bigint(
        "sketch", lit([percentile / 100 for percentile in percentiles])
    )
    return aggregate_with_lookup(
        readings,
        sensors.select("sensor_id", *CITY_TYPE_KEYS),
        "sensor_id",
        [],
        [sketch_agg],
        [merge_agg],
    ).select(
        *CITY_TYPE_KEYS,
        kll_sketch_get_n_bigint("sketch").alias("reading_count"),
        *[
            moments.from_fixed_point(quantiles[index]).alias(f"p{percentile}")
            for index, percentile in enumerate(percentiles)
        ],
    )


def estimate_reporting_sensors(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Estimate the daily and trailing seven-day distinct counts of reporting sensors per type."""
    daily_sketches = (
        readings.groupBy("sensor_id", utc_date("reading_at").alias("day"))
        .count()
        .join(sensors, "sensor_id")
        .groupBy("sensor_type_id", "day")
        .agg(
            F.sum("count").alias("count"),
            hll_sketch_agg("sensor_id", DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )
    is_same_day = col("age") == 0
    return (
        daily_sketches.withColumn("age", explode(lit(list(range(7)))))
        .groupBy("sensor_type_id", date_add("day", "age").alias("report_date"))
        .agg(
            F.max(when(is_same_day, col("count"))).alias("reading_count"),
            F.max(when(is_same_day, hll_sketch_estimate("sketch"))).alias(
                "sensors_day"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("sensors_week"),
        )
        .filter("reading_count IS NOT NULL")
    )


def find_heavy_hitters(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the sensor codes with at least ``min_share`` of each day's events. Codes just below it may also appear."""
    threshold = 0.9 * min_share
    top_k = math.ceil(1 / threshold) + 1
    max_items_tracked = max(FREQUENT_ITEMS_TRACKED, math.ceil(100 / min_share))
    return (
        events.select(utc_date("event_at").alias("event_date"), "metadata.sensor_code")
        .filter("sensor_code IS NOT NULL")
        .groupBy("event_date")
        .agg(
            count("*").alias("day_total"),
            expr(f"approx_top_k(sensor_code, {top_k}, {max_items_tracked})").alias(
                "top"
            ),
        )
        .select(
            "event_date",
            inline("top").alias("sensor_code", "estimated_count"),
            "day_total",
        )
        .filter(col("estimated_count") >= threshold * col("day_total"))
    )
