"""Models for next-day hourly forecasting and air-quality index estimation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    date_diff,
    explode,
    lit,
    sequence,
    timestamp_micros,
    try_divide,
    try_element_at,
    unix_micros,
    when,
)

from streetgauge.functions.clock import (
    HOUR,
    hour_of_day,
    hour_start,
    timestamp_lit,
    is_weekend,
    micros,
    start_of_day,
    utc_date,
)
from streetgauge.operators.rollups import CITY_TYPE_KEYS, aggregate_totals_by
from streetgauge.plans.staging import checkpoint

AIR_CHANNELS = ("pm2_5", "pm_coarse", "ozone")

# A series is only forecast if the previous day has at least this many observed hours to estimate its daily mean.
MIN_OBSERVED_HOURS = 12
# Weight multipliers for historical days: decay per day of age, and a discount for a weekday/weekend mismatch.
DAILY_DECAY = 0.75
OTHER_DAY_TYPE_WEIGHT = 0.05


def hourly_forecast(readings: DataFrame, sensors: DataFrame, day: date) -> DataFrame:
    """Forecast the 24 hourly means of ``day`` for each city and sensor type with enough data on the previous day.

    The forecast is the previous day's mean plus a seasonal offset for each hour. The offset is the weighted average
    deviation of that hour from the daily mean over all earlier days. Weights favour recent days, days of the same
    type (weekday or weekend), and days with more observed hours, whose mean is more reliable.

    ``flat_value`` is the naive baseline forecast with no offset. ``actual_value`` is populated where ``day`` already
    has readings. Anomalous readings are excluded.
    """
    hourly_means = checkpoint(
        aggregate_totals_by(
            readings.filter("NOT is_anomaly"),
            sensors,
            CITY_TYPE_KEYS,
            hour=hour_start("reading_at"),
        ).select(
            *CITY_TYPE_KEYS,
            date_diff(lit(day), utc_date("hour")).alias("age"),
            hour_of_day("hour").alias("hour_of_day"),
            (is_weekend("hour") == (day.isoweekday() > 5)).alias("same_kind"),
            (col("value_sum").cast("double") / col("reading_count")).alias("value"),
        )
    )
    day_window = Window.partitionBy(*CITY_TYPE_KEYS, "age")
    history = hourly_means.filter("age > 0").withColumns(
        {
            "level": avg("value").over(day_window),
            "observed": count("*").over(day_window),
        }
    )
    day_type_weight = when(col("same_kind"), 1.0).otherwise(OTHER_DAY_TYPE_WEIGHT)
    weight = F.pow(DAILY_DECAY, "age") * day_type_weight * (col("observed") / 24) ** 2
    hourly_offsets = history.groupBy(*CITY_TYPE_KEYS, "hour_of_day").agg(
        try_divide(F.sum(weight * (col("value") - col("level"))), F.sum(weight)).alias(
            "departure"
        )
    )
    forecast_hour = unix_micros(timestamp_lit(start_of_day(day))) + col(
        "hour_of_day"
    ) * micros(HOUR)
    return (
        history.filter(f"age = 1 AND observed >= {MIN_OBSERVED_HOURS}")
        .groupBy(*CITY_TYPE_KEYS)
        .agg(avg("value").alias("flat_value"))
        .withColumn("hour_of_day", explode(sequence(lit(0), lit(23))))
        .join(hourly_offsets, [*CITY_TYPE_KEYS, "hour_of_day"], "left")
        .join(hourly_means.filter("age = 0"), [*CITY_TYPE_KEYS, "hour_of_day"], "left")
        .select(
            *CITY_TYPE_KEYS,
            timestamp_micros(forecast_hour).alias("forecast_hour"),
            (col("flat_value") + coalesce("departure", lit(0.0))).alias(
                "forecast_value"
            ),
            col("value").alias("actual_value"),
            "flat_value",
        )
    )


def estimate_air_index(
    events: DataFrame, channels: Sequence[str] = AIR_CHANNELS
) -> DataFrame:
    """Estimate the index of each air-quality event that has all the pollutant channels.

    The model is fitted to the events that report a finite index and are known not to be anomalous.
    """
    features = [try_element_at("raw", lit(channel)) for channel in channels]
    complete_events = events.filter(col("metadata.type") == "AIR_QUALITY")
    for feature in features:
        complete_events = complete_events.filter(_is_finite(feature))
    target = col("event_value")
    prediction = least_squares(
        complete_events.filter(_is_finite(target) & ~col("is_anomaly")),
        features,
        target,
    )
    return complete_events.select(
        "event_id", "event_at", "event_value", prediction.alias("estimated_value")
    )


def least_squares(
    training_df: DataFrame, features: Sequence[Column], target: Column
) -> Column:
    """Fit ordinary least squares with an intercept and return the prediction as a column expression.

    The prediction is null if the fit is not unique. Means and covariances are computed in a single aggregation,
    so only that small matrix is collected to the driver.
    """
    variables = [*features, target]
    row_count, means, covariances = training_df.agg(
        count("*"),
        array(*[avg(variable) for variable in variables]),
        array(
            *[
                array(*[covar_pop(feature, variable) for variable in variables])
                for feature in features
            ]
        ),
    ).first()
    null_prediction = lit(None).cast("double")
    if row_count <= len(features):
        return null_prediction

    cov_matrix = np.array(covariances, dtype=float)
    stddevs = np.sqrt(np.diag(cov_matrix))
    if not (np.isfinite(cov_matrix).all() and stddevs.all()):
        return null_prediction
    correlations = cov_matrix[:, :-1] / np.outer(stddevs, stddevs)
    if np.linalg.matrix_rank(correlations, tol=1e-11) < len(features):
        return null_prediction
    coefficients = np.linalg.solve(correlations, cov_matrix[:, -1] / stddevs) / stddevs
    terms = zip(coefficients.tolist(), features, means[:-1], strict=True)
    return sum(
        (coefficient * (feature - mean) for coefficient, feature, mean in terms),
        lit(means[-1]),
    )


def _is_finite(value: Column) -> Column:
    return F.abs(value) < float("inf")
