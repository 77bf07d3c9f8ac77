"""Logistic regression models for scoring anomalous readings and predicting alert SLA breaches."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    floor,
    get,
    greatest,
    lag,
    least,
    lit,
    log1p,
    rint,
    sort_array,
    sqrt,
    try_divide,
    when,
)

from streetgauge.functions.clock import hour_of_day, timestamp_lit, is_weekend
from streetgauge.functions.health import SLA_MINUTES, SLA_SEVERITY, minutes_to_resolve
from streetgauge.operators.trends import TRAFFIC_PERIODS
from streetgauge.plans.joins import skew_join
from streetgauge.plans.running import with_running_totals, with_row_frames
from streetgauge.plans.staging import checkpoint, materialize

# Lookback sizes, in readings, for a sensor's rolling level and rolling spread.
LEVEL_ROWS = 5
SPREAD_ROWS = 24
# Cap on deviation ratios, since larger values are no stronger evidence of an anomaly.
MAX_RATIO = 50.0
# Smoothing prior: with this many resolved alerts, a city's breach rate and the base rate have equal weight.
CITY_PRIOR_ALERTS = 20


def fit_probability(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a logistic regression and return its probability as an expression over the feature columns.

    Features have a small range and are rounded to one decimal place, so one pass aggregates any amount of training
    data into a bounded set of weighted points for the solver. The fitted weights are then applied to the unrounded
    features, which avoids ties. If either class is missing, every row gets the smoothed base rate.
    """
    rounded_features = [
        (rint(col(name) * 10) / 10).alias(name) for name in feature_cols
    ]
    weighted_points = checkpoint(
        train_df.groupBy(
            *rounded_features, col(label_col).cast("double").alias("label")
        ).count()
    )
    label_counts = dict(weighted_points.groupBy("label").sum("count").collect())
    if len(label_counts) < 2:
        return lit((label_counts.get(1.0, 0) + 1) / (sum(label_counts.values()) + 2))

    classifier = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-7)
    model = classifier.fit(
        weighted_points.withColumn("features", array_to_vector(array(*feature_cols)))
    )
    weights = zip(feature_cols, model.coefficients.toArray().tolist(), strict=True)
    return 1 / (
        1
        + exp(
            -sum((weight * col(name) for name, weight in weights), lit(model.intercept))
        )
    )


def score_anomalies(readings: DataFrame, scoring_start: datetime) -> DataFrame:
    """Train on anomaly flags before ``scoring_start`` and give each remaining reading an ``anomaly_score`` in [0, 1].

    The features are dimensionless ratios measuring how far a reading deviates from its sensor's preceding readings, so
    one model covers all sensor types and unseen sensors. No feature uses labels or future readings.
    """
    value = col("value")

    def build_rolling_columns(window: WindowSpec) -> dict[str, Column]:
        def rolling_sum(expr: Column) -> Column:
            """Subtract two running sums, avoiding a sliding frame that would be recomputed for every row."""
            newer, older = (
                window.rowsBetween(Window.unboundedPreceding, -offset - 1)
                for offset in (0, SPREAD_ROWS)
            )
            return F.sum(expr).over(newer) - coalesce(F.sum(expr).over(older), lit(0.0))

        return {
            "previous": array(
                *[lag(value, offset + 1).over(window) for offset in range(LEVEL_ROWS)]
            ),
            "total": rolling_sum(value),
            "squares": rolling_sum(value * value),
        }

    def score_deviation(expected: Column, scale: Column) -> Column:
        ratio = F.abs(value - expected) / (scale + 0.01 * F.abs(expected) + 0.001)
        return log1p(least(coalesce(ratio, lit(0.0)), lit(MAX_RATIO)))

    level_count = least(col("position") - 1, lit(LEVEL_ROWS)).cast("int")
    q3, median, q1 = (
        get("previous", floor(level_count * fraction).cast("int"))
        for fraction in (0.25, 0.5, 0.75)
    )
    spread_count = least(col("position") - 1, lit(SPREAD_ROWS))
    mean = try_divide("total", spread_count)
    std = sqrt(
        try_divide(F.abs(col("squares") - mean * col("total")), spread_count - 1)
    )
    features = {
        "against_spread": score_deviation(mean, std),
        "against_quartiles": score_deviation(median, q3 - q1),
        "against_level": score_deviation(median, F.abs(median) + 1),
    }
    series_df = readings.select(
        "reading_id",
        "sensor_id",
        "reading_at",
        "is_anomaly",
        col("reading_value").cast("double").alias("value"),
    )
    numbered_df = with_running_totals(
        series_df, ["sensor_id"], ["reading_at", "reading_id"], {"position": lit(1)}
    )
    features_df = materialize(
        with_row_frames(
            numbered_df,
            ["sensor_id"],
            "position",
            SPREAD_ROWS,
            0,
            build_rolling_columns,
        )
        .withColumn("previous", sort_array("previous", asc=False))
        .withColumns(
            {**features, "is_scored": col("reading_at") >= timestamp_lit(scoring_start)}
        )
        .select("reading_id", "is_anomaly", "is_scored", *features)
    )
    score = fit_probability(
        features_df.filter("NOT is_scored"), list(features), "is_anomaly"
    )
    return features_df.filter("is_scored").select(
        "reading_id", score.alias("anomaly_score"), "is_anomaly"
    )


def predict_sla_breaches(
    alerts: DataFrame,
    alert_types: DataFrame,
    sensors: DataFrame,
    scoring_start: datetime,
) -> DataFrame:
    """Predict the probability that each alert raised at or after ``scoring_start`` takes over 30 minutes to resolve.

    The model is trained on alerts resolved before that time, and uses only features available when an alert is raised:
    severity, night and weekend indicators, and the city's historical breach rate.
    """
    cutoff = timestamp_lit(scoring_start)
    features_df = (
        alerts.join(alert_types, "alert_type_id", "left")
        .join(sensors, "sensor_id", "left")
        .withColumns(
            {
                "breached": when(
                    col("is_resolved"), minutes_to_resolve() > SLA_MINUTES
                ),
                "severity": F.expr(
                    f"least(greatest(coalesce(severity, {SLA_SEVERITY}), 1), 5)"
                ),
                "at_night": hour_of_day("alert_raised_at")
                .isin(*TRAFFIC_PERIODS["OFF_PEAK"])
                .cast("int"),
                "at_weekend": is_weekend("alert_raised_at").cast("int"),
            }
        )
    )
    is_training = col("breached").isNotNull() & (
        greatest("alert_raised_at", "alert_resolved_at") < cutoff
    )
    base_rate = (
        features_df.filter(is_training).agg(avg(col("breached").cast("int"))).first()[0]
        or 0.0
    )
    smoothed_rate = (count_if("breached") + CITY_PRIOR_ALERTS * base_rate) / (
        count("*") + CITY_PRIOR_ALERTS
    )
    city_target_encoding = (10 * (smoothed_rate - base_rate)).alias("city_record")
    city_encodings_df = (
        features_df.filter(is_training).groupBy("city_id").agg(city_target_encoding)
    )
    features_df = skew_join(features_df, city_encodings_df, "city_id", "left").fillna(
        0, ["city_record"]
    )

    feature_cols = ["severity", "at_night", "at_weekend", "city_record"]
    probability = fit_probability(
        features_df.filter(is_training), feature_cols, "breached"
    )
    return features_df.filter(col("alert_raised_at") >= cutoff).select(
        "alert_id", probability.alias("breach_probability"), "breached"
    )
