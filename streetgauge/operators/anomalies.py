"""Anomaly detection: the three-sigma rule, threshold breaches, MAD outliers and stuck sensors."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    max_by,
    sequence,
    struct,
    unix_micros,
    when,
)

from streetgauge.functions import moments
from streetgauge.functions.clock import micros, shift_timestamp, utc_date
from streetgauge.functions.text import normalize_code, matches_code
from streetgauge.plans.joins import skew_join
from streetgauge.plans.running import SIGN_COL, exact_percentile, with_trailing_totals
from streetgauge.plans.runs import find_reading_runs
from streetgauge.plans.staging import materialize

BASELINE_WINDOW = timedelta(hours=24)
SIGMA_THRESHOLD = 3
ANOMALY_ALERT_TYPE = "ANOMALY_DETECTED"


@dataclass(frozen=True)
class ReadingBounds:
    """The sensors, days and time range of a set of readings, used to select the history needed to score them.

    ``sensor_days`` holds the earliest ``reading_at`` per ``sensor_id`` and day. That reading's baseline window touches
    every day needed by later readings on the same day. ``first`` and ``last`` are epoch microseconds, or None if there
    are no readings.
    """

    sensor_days: DataFrame
    first: int | None
    last: int | None

    @classmethod
    def of(cls, readings: DataFrame) -> ReadingBounds:
        """Compute the bounds in a single scan of the readings."""
        sensor_days = materialize(
            readings.groupBy("sensor_id", utc_date("reading_at").alias("day"))
            .agg(
                F.min("reading_at").alias("reading_at"),
                F.max("reading_at").alias("last_at"),
            )
            .drop("day")
        )
        first, last = sensor_days.agg(
            F.min(unix_micros("reading_at")), F.max(unix_micros("last_at"))
        ).first()
        return cls(sensor_days.drop("last_at"), first, last)


def flag_anomalies(
    readings: DataFrame,
    history: DataFrame | None = None,
    *,
    summed_history: DataFrame | None = None,
    extent: ReadingBounds | None = None,
    span: timedelta = BASELINE_WINDOW,
    sigma: float = SIGMA_THRESHOLD,
) -> DataFrame:
    """Score each reading against a rolling baseline of its sensor's readings over the preceding ``span``.

    Adds ``baseline_count``, ``baseline_avg`` and ``baseline_std``, and sets ``is_anomaly``. The baseline
    uses both ``readings`` and ``history``, including anomalies, so a flag depends only on earlier values
    and never on earlier flags. Readings with the same timestamp are excluded from each other's baselines.

    ``summed_history`` is additional history pre-aggregated per sensor with ``aggregate_baseline_sums``. All of it
    must fall within every reading's baseline window. Pass ``extent`` to skip a scan if the bounds of the readings
    are already known.
    """
    timeline = _select_scoring_columns(
        readings, struct(*readings.drop("sensor_id", "reading_id").columns)
    )
    shared_sums = (
        []
        if summed_history is None
        else [summed_history.select("sensor_id", *moments.SUM_COLUMNS)]
    )
    if history is not None:
        partial_history, shared_history = _split_history(
            history, extent or ReadingBounds.of(readings), span
        )
        timeline = timeline.union(_select_scoring_columns(partial_history, lit(None)))
        shared_sums += (
            []
            if shared_history is None
            else [aggregate_baseline_sums(shared_history, "sensor_id")]
        )
    baseline_sums = (
        with_trailing_totals(
            timeline,
            ["sensor_id"],
            "_at",
            "reading_id",
            micros(span),
            moments.sum_terms("_units", SIGN_COL),
        )
        .filter(col("_scored").isNotNull())
        .select("reading_id", "sensor_id", "_scored.*", *moments.SUM_COLUMNS)
    )
    if shared_sums:
        baseline_sums = _add_shared_baseline_sums(
            baseline_sums, reduce(DataFrame.union, shared_sums)
        )
    return moments.with_mean_and_std(
        baseline_sums, "baseline_count", "baseline_avg", "baseline_std"
    ).withColumn(
        "is_anomaly",
        moments.is_outlier("reading_value", "baseline_avg", "baseline_std", sigma),
    )


def aggregate_baseline_sums(readings: DataFrame, *keys: str | Column) -> DataFrame:
    """Aggregate the exact sums needed for a baseline's mean and standard deviation, grouped by ``keys``."""
    return (
        readings.withColumn("_units", moments.to_fixed_point("reading_value"))
        .groupBy(*keys)
        .agg(*moments.sum_aggregates("_units"))
    )


def get_baseline_days(
    readings: DataFrame, span: timedelta = BASELINE_WINDOW
) -> DataFrame:
    """Return the ``sensor_id`` and ``day`` pairs that the readings' baseline windows overlap, not deduplicated."""
    baseline_days = sequence(
        utc_date(shift_timestamp("reading_at", -span)), utc_date("reading_at")
    )
    return readings.select("sensor_id", explode(baseline_days).alias("day"))


def with_alert_columns(
    scored_readings: DataFrame,
    alert_types: DataFrame,
    threshold: Decimal | None = None,
    sigma: float = SIGMA_THRESHOLD,
) -> DataFrame:
    """Add ``alert_type_id`` and ``threshold_value`` for anomalous readings; both are null on other rows.

    The threshold is the baseline's upper limit, even for low outliers. Passing ``threshold`` overrides the
    recorded value but does not affect detection. The type is null if no alert type matches ``ANOMALY_ALERT_TYPE``.
    """
    alert_type_id = (
        alert_types.filter(matches_code("type_name", ANOMALY_ALERT_TYPE))
        .agg(F.min("alert_type_id"))
        .scalar()
    )
    threshold_value = coalesce(
        lit(threshold).cast("decimal(20,4)"),
        moments.upper_limit("baseline_avg", "baseline_std", sigma),
    )
    is_anomaly = col("is_anomaly")
    return scored_readings.withColumns(
        {
            "alert_type_id": when(is_anomaly, alert_type_id),
            "threshold_value": when(is_anomaly, threshold_value),
        }
    )


def to_alerts(readings: DataFrame) -> DataFrame:
    """Build an open alert for each reading that was assigned an alert type by ``with_alert_columns``."""
    return readings.filter(col("alert_type_id").isNotNull()).select(
        "reading_id",
        "sensor_id",
        "alert_type_id",
        col("reading_value").alias("trigger_value"),
        "threshold_value",
        col("reading_at").alias("alert_raised_at"),
        lit(False).alias("is_resolved"),
    )


def build_anomaly_alerts(
    scored_readings: DataFrame,
    alert_types: DataFrame,
    threshold: Decimal | None = None,
    sigma: float = SIGMA_THRESHOLD,
) -> DataFrame:
    """Build an open alert for each anomaly detected by ``flag_anomalies``."""
    return to_alerts(with_alert_columns(scored_readings, alert_types, threshold, sigma))


def find_threshold_breaches(
    readings: DataFrame, sensors: DataFrame, registry: DataFrame
) -> DataFrame:
    """Find readings above the critical or warning threshold in their sensor's latest registry document.

    The critical threshold takes precedence when both are exceeded.
    """
    latest_thresholds = registry.groupBy(
        normalize_code("sensor_code").alias("code_key")
    ).agg(
        max_by("thresholds.warning", "registry_id").alias("warning"),
        max_by("thresholds.critical", "registry_id").alias("critical"),
    )
    sensor_thresholds = sensors.select(
        "sensor_id", normalize_code("sensor_code").alias("code_key")
    ).join(latest_thresholds, "code_key")
    value = col("reading_value").cast("double")
    is_critical = value > col("critical")
    return (
        readings.join(materialize(sensor_thresholds.drop("code_key")), "sensor_id")
        .filter(is_critical | (value > col("warning")))
        .select(
            "reading_id",
            "sensor_id",
            col("reading_at").alias("alert_raised_at"),
            col("reading_value").alias("trigger_value"),
            when(is_critical, col("critical"))
            .otherwise(col("warning"))
            .alias("threshold_value"),
            when(is_critical, "critical").otherwise("warning").alias("breach_level"),
        )
    )


def find_mad_outliers(readings: DataFrame, mad_multiplier: int = 20) -> DataFrame:
    """Find readings more than ``mad_multiplier`` median absolute deviations (MAD) from their sensor's median.

    Unlike the mean and standard deviation, the median and MAD are robust to the error codes this rule is
    meant to detect. Both are computed exactly from counts per distinct value.
    """
    value_counts = materialize(readings.groupBy("sensor_id", "reading_value").count())
    medians = exact_percentile(
        value_counts, ["sensor_id"], "reading_value", "count", 50
    )
    medians = materialize(medians.withColumnRenamed("reading_value", "median_value"))

    abs_deviation = F.abs(col("reading_value") - col("median_value")).cast(
        "decimal(20,4)"
    )
    deviations = value_counts.join(medians, "sensor_id").select(
        "sensor_id", abs_deviation.alias("median_deviation"), "count"
    )
    mad_by_sensor = exact_percentile(
        materialize(deviations), ["sensor_id"], "median_deviation", "count", 50
    )
    sensor_stats = materialize(
        mad_by_sensor.filter("median_deviation > 0").join(medians, "sensor_id")
    )
    return (
        readings.join(sensor_stats, "sensor_id")
        .filter(abs_deviation > mad_multiplier * col("median_deviation"))
        .select(
            "reading_id",
            "sensor_id",
            "reading_at",
            "reading_value",
            "median_value",
            "median_deviation",
        )
    )


def find_anomaly_episodes(readings: DataFrame) -> DataFrame:
    """Find runs of consecutive anomalous readings per sensor, with their min and max values and recovery time."""
    return find_reading_runs(readings, "is_anomaly", col("shared_value")).select(
        "first_reading_id",
        "sensor_id",
        "started_at",
        "ended_at",
        "reading_count",
        "min_value",
        "max_value",
        col("next_at").alias("recovered_at"),
    )


def find_stuck_runs(readings: DataFrame, min_timestamps: int = 6) -> DataFrame:
    """Find runs in which a sensor repeats the same value.

    Run length is measured in distinct timestamps so that resent duplicates cannot create a run.
    """
    return find_reading_runs(
        readings, "reading_value", col("instant_count") >= min_timestamps
    ).select(
        "first_reading_id",
        "sensor_id",
        col("shared_value").alias("stuck_value"),
        "started_at",
        "ended_at",
        "reading_count",
    )


def _select_scoring_columns(readings: DataFrame, payload: Column) -> DataFrame:
    fixed_point = moments.to_fixed_point("reading_value")
    epoch_micros = unix_micros("reading_at")
    return readings.select(
        "sensor_id",
        "reading_id",
        fixed_point.alias("_units"),
        epoch_micros.alias("_at"),
        payload.alias("_scored"),
    )


def _split_history(
    history: DataFrame, extent: ReadingBounds, span: timedelta
) -> tuple[DataFrame, DataFrame | None]:
    """Split history into rows in only some baseline windows and rows shared by all of them (None if no overlap).

    For a batch spanning a few minutes, the shared part covers nearly the whole day and only needs to be summed.
    """
    first, last = extent.first or 0, extent.last or 0

    def in_time_range(start: int, stop: int) -> Column:
        return expr(
            f"reading_at >= timestamp_micros({start}L) AND reading_at < timestamp_micros({stop}L)"
        )

    is_shared = in_time_range(last - micros(span), first)
    candidates = history.filter(
        in_time_range(first - micros(span), last) & ~is_shared
    ).withColumn("day", utc_date("reading_at"))
    matched = skew_join(
        candidates,
        get_baseline_days(extent.sensor_days, span).distinct(),
        ["sensor_id", "day"],
        "left_semi",
    )
    partial_history = materialize(
        matched.select("reading_id", "sensor_id", "reading_value", "reading_at")
    )
    return partial_history, (
        history.filter(is_shared) if last - first < micros(span) else None
    )


def _add_shared_baseline_sums(
    baseline_sums: DataFrame, shared_sums: DataFrame
) -> DataFrame:
    totals = struct(*[F.sum(name).alias(name) for name in moments.SUM_COLUMNS])
    per_sensor = shared_sums.groupBy("sensor_id").agg(totals.alias("_common"))
    merged_sums = {
        name: expr(f"{name} + coalesce(_common.{name}, 0)")
        for name in moments.SUM_COLUMNS
    }
    return (
        skew_join(baseline_sums, per_sensor, "sensor_id", "left")
        .withColumns(merged_sums)
        .select(baseline_sums.columns)
    )
