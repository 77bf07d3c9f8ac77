"""Sensor baselines computed over the full history rather than the last day."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    percentile_approx,
    regr_r2,
    regr_slope,
    sqrt,
    var_samp,
    when,
)

from streetgauge.functions import moments
from streetgauge.functions.clock import (
    DAY,
    hour_of_day,
    hour_start,
    timestamp_lit,
    is_weekend,
    time_bucket_index,
)
from streetgauge.operators.anomalies import SIGMA_THRESHOLD
from streetgauge.operators.rollups import CITY_TYPE_KEYS
from streetgauge.plans.joins import skew_join
from streetgauge.plans.staging import materialize

# A standard deviation below this is floating-point noise on a constant series, far below measurement precision.
ROUNDING_TOLERANCE = 1e-6
# If only two sensors disagree, there is no way to tell which one is wrong.
MIN_PEER_GROUP = 3


def seasonal_anomalies(readings: DataFrame, scoring_start: datetime) -> DataFrame:
    """Score readings at or after ``scoring_start`` against their sensor's seasonal baseline.

    Baselines use earlier unflagged readings, grouped by hour of day and weekday versus weekend.
    """
    baseline_keys = ["sensor_id", "hour_of_day", "is_weekend"]
    keyed_readings = readings.withColumns(
        {
            "hour_of_day": hour_of_day("reading_at"),
            "is_weekend": is_weekend("reading_at"),
            "units": moments.to_fixed_point("reading_value"),
        }
    )
    is_scored = col("reading_at") >= timestamp_lit(scoring_start)
    train_sums = (
        keyed_readings.filter(~is_scored & ~col("is_anomaly"))
        .groupBy(*baseline_keys)
        .agg(*moments.sum_aggregates("units"))
    )
    baselines = moments.with_mean_and_std(
        train_sums, "train_count", "expected_value", "expected_std"
    )
    return skew_join(
        keyed_readings.filter(is_scored), baselines, baseline_keys, "left"
    ).select(
        "reading_id",
        "sensor_id",
        coalesce("train_count", lit(0)).alias("train_count"),
        "expected_value",
        "expected_std",
        moments.is_outlier(
            "reading_value", "expected_value", "expected_std", SIGMA_THRESHOLD
        ).alias("is_unusual"),
    )


def clipped_baselines(readings: DataFrame) -> DataFrame:
    """Compute each sensor's mean and standard deviation after iterating three-sigma clipping to convergence.

    Readings are pre-aggregated to counts per distinct value. A sensor's retained values always form a range, so each
    iteration is one aggregation over the in-range values and writes one row per sensor. Converged sensors are skipped,
    and the materialized value counts are pruned whenever at least half of them are no longer needed.
    """
    value_counts = readings.groupBy("sensor_id", "reading_value").count()
    value_counts = materialize(
        value_counts.withColumn("units", moments.to_fixed_point("reading_value"))
    )
    max_deviation = SIGMA_THRESHOLD * col("baseline_std")
    has_outliers = _is_clipped("lowest") | _is_clipped("highest")

    iteration_stats = []
    retained_df = value_counts
    materialized_count = value_counts.count()
    while True:
        sums_df = retained_df.groupBy("sensor_id").agg(
            count("*").alias("distinct_values"),
            F.min("reading_value").alias("lowest"),
            F.max("reading_value").alias("highest"),
            *moments.sum_aggregates("units", "count"),
        )
        iteration_stats.append(
            materialize(
                moments.with_mean_and_std(
                    sums_df, "kept_count", "baseline_avg", "baseline_std"
                )
            )
        )
        unconverged_df = iteration_stats[-1].filter(has_outliers)
        remaining_count = unconverged_df.agg(F.sum("distinct_values")).first()[0]
        if not remaining_count:
            break
        clip_bounds = unconverged_df.select(
            "sensor_id",
            greatest("lowest", col("baseline_avg") - max_deviation).alias("low"),
            least("highest", col("baseline_avg") + max_deviation).alias("high"),
        )
        retained_df = (
            value_counts.join(clip_bounds, "sensor_id")
            .filter("reading_value BETWEEN low AND high")
            .select(value_counts.columns)
        )
        if 2 * remaining_count <= materialized_count:
            value_counts = retained_df = materialize(retained_df)
            materialized_count = remaining_count

    converged_dfs = [
        df.filter(~has_outliers).withColumn("clip_rounds", lit(i))
        for i, df in enumerate(iteration_stats)
    ]
    return (
        reduce(DataFrame.union, converged_dfs)
        .join(
            iteration_stats[0].select(
                "sensor_id", col("kept_count").alias("reading_count")
            ),
            "sensor_id",
        )
        .selectExpr(
            "sensor_id",
            "kept_count",
            "reading_count - kept_count AS removed_count",
            "clip_rounds",
            "baseline_avg",
            "baseline_std",
        )
    )


def sensor_drift(
    readings: DataFrame,
    sensors: DataFrame,
    min_days: int,
    min_sigmas: float,
    min_r2: float,
) -> DataFrame:
    """Estimate each sensor's linear drift relative to its peers, the sensors of the same type in the same city.

    Hourly means are adjusted for the sensor's daily seasonality, and the residuals are scaled by its within-day
    standard deviation, which drift does not inflate. Subtracting the daily peer median removes weather and event
    effects, and a linear trend is fitted to the result. ``is_drifting`` is true if R-squared is at least ``min_r2``
    and the absolute total drift is at least ``min_sigmas``.

    On days when a city has too few peers, the median falls back to all sensors of the type. They do not share the
    city's weather, so a result with few ``days_with_neighbours`` is less reliable.

    Returns one row per sensor. If ``is_drifting`` is null, ``not_judged`` gives the reason: ``no_readings`` (no
    unflagged readings), ``too_few_days`` (under ``min_days``), ``no_scatter`` (no within-day variance to scale by),
    or ``too_few_peers`` (on the days the sensor reported).
    """
    hourly_df = (
        readings.filter("NOT is_anomaly")
        .groupBy("sensor_id", hour_start("reading_at").alias("hour"))
        .agg(avg(col("reading_value").cast("double")).alias("level"))
    )
    # The windows run over hourly and daily means, so partition size is bounded by the date range.
    seasonal_mean = avg("level").over(
        Window.partitionBy("sensor_id", hour_of_day("hour"), is_weekend("hour"))
    )
    has_variance = coalesce(col("scatter") > ROUNDING_TOLERANCE, lit(False))
    daily_df = materialize(
        hourly_df.repartition("sensor_id")
        .withColumn("excess", col("level") - seasonal_mean)
        .groupBy("sensor_id", time_bucket_index("hour", DAY).alias("day"))
        .agg(avg("excess").alias("excess"), var_samp("excess").alias("variance"))
        .withColumn(
            "scatter", sqrt(avg("variance").over(Window.partitionBy("sensor_id")))
        )
        .withColumn("sigmas", when(has_variance, col("excess") / col("scatter")))
        .join(sensors.select("sensor_id", *CITY_TYPE_KEYS), "sensor_id")
    )
    comparison_df = daily_df
    for name, keys in {
        "city_sigmas": [*CITY_TYPE_KEYS, "day"],
        "type_sigmas": ["sensor_type_id", "day"],
    }.items():
        peer_median = when(
            count("sigmas") >= MIN_PEER_GROUP, percentile_approx("sigmas", 0.5)
        )
        comparison_df = skew_join(
            comparison_df,
            daily_df.groupBy(*keys).agg(peer_median.alias(name)),
            keys,
            "left",
        )
    peer_deviation = col("sigmas") - coalesce("city_sigmas", "type_sigmas")
    slope = regr_slope(peer_deviation, "day")
    compared_day = when(peer_deviation.isNotNull(), col("day"))
    trends_df = comparison_df.groupBy("sensor_id", "scatter").agg(
        count("*").alias("days_reported"),
        count(peer_deviation).alias("days_compared"),
        count(col("sigmas") - col("city_sigmas")).alias("days_with_neighbours"),
        (slope * col("scatter")).alias("drift_per_day"),
        (slope * (F.max(compared_day) - F.min(compared_day))).alias("drift_sigmas"),
        regr_r2(peer_deviation, "day").alias("fit"),
    )
    skip_reason = (
        when(col("days_reported") == 0, "no_readings")
        .when(col("days_reported") < max(min_days, 2), "too_few_days")
        .when(~has_variance, "no_scatter")
        .when(col("days_compared") < max(min_days, 2), "too_few_peers")
    )
    is_drifting = (F.abs("drift_sigmas") >= min_sigmas) & (col("fit") >= min_r2)
    return (
        sensors.select("sensor_id", *CITY_TYPE_KEYS)
        .join(trends_df, "sensor_id", "left")
        .fillna(0, ["days_reported", "days_compared", "days_with_neighbours"])
        .withColumns(
            {
                "is_drifting": when(skip_reason.isNull(), is_drifting),
                "not_judged": skip_reason,
            }
        )
        .drop("scatter")
    )


def _is_clipped(value_col: str) -> Column:
    return moments.is_outlier(
        value_col, "baseline_avg", "baseline_std", SIGMA_THRESHOLD
    )
