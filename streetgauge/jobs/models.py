"""Jobs that fit models to historical data. Predictive jobs train on older data and score the last ``days``."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from streetgauge.functions.clock import DAY, start_of_day
from streetgauge.jobs.common import clock, last_complete_days
from streetgauge.models import baselines, classifiers, profiles, regression
from streetgauge.sources.schemas import ALERT, ALERT_TYPE, EVENT, READING, SENSOR
from streetgauge.sources.warehouse import Warehouse


def clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's mean and standard deviation, excluding outliers."""
    return baselines.clipped_baselines(Warehouse.open(spark, data_dir).read(READING))


def seasonal_anomalies(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None, days: int = 7
) -> DataFrame:
    """Score recent readings against their sensor's seasonal baseline for the same hour and day type."""
    return baselines.seasonal_anomalies(
        Warehouse.open(spark, data_dir).read(READING), clock(as_of) - days * DAY
    )


def sensor_drift_detection(
    spark: SparkSession,
    data_dir: str,
    *,
    min_days: int = 10,
    min_sigmas: float = 1.0,
    min_fit: float = 0.6,
) -> DataFrame:
    """Detect sensors that drift from their peers too gradually for a 24-hour baseline to catch.

    A sensor is drifting if a linear fit of its daily offset from its peers explains at least ``min_fit`` of the
    variance and shows a total drift of at least ``min_sigmas``. Returns one row per sensor. Sensors with fewer than
    ``min_days`` days of comparisons get a reason but no classification.
    """
    warehouse = Warehouse.open(spark, data_dir)
    return baselines.sensor_drift(
        warehouse.read(READING), warehouse.read(SENSOR), min_days, min_sigmas, min_fit
    )


def anomaly_classifier(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None, days: int = 7
) -> DataFrame:
    """Score recent readings with a classifier trained on the stored anomaly flags of earlier readings."""
    return classifiers.score_anomalies(
        Warehouse.open(spark, data_dir).read(READING), clock(as_of) - days * DAY
    )


def sla_breach_model(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None, days: int = 7
) -> DataFrame:
    """Predict each recent alert's probability of taking over 30 minutes to resolve, as of when it was raised."""
    warehouse = Warehouse.open(spark, data_dir)
    since = clock(as_of) - days * DAY
    return classifiers.predict_sla_breaches(
        *map(warehouse.read, (ALERT, ALERT_TYPE, SENSOR)), since
    )


def hourly_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Forecast the hourly means for ``day`` per city and sensor type, training on all earlier days.

    Defaults to the last complete day, so the forecast can be evaluated against actual values.
    """
    warehouse = Warehouse.open(spark, data_dir)
    day = day or last_complete_days(as_of, 1)[0]
    readings = warehouse.read(READING, until=start_of_day(day) + DAY)
    return regression.hourly_forecast(readings, warehouse.read(SENSOR), day)


def daily_profile_clusters(
    spark: SparkSession, data_dir: str, *, clusters: int = 4
) -> DataFrame:
    """Cluster sensors by daily profile, for example to separate commuter roads from nightlife streets."""
    return profiles.profile_clusters(
        Warehouse.open(spark, data_dir).read(READING), clusters
    )


def air_index_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the air quality index from raw pollutant channels, to fill gaps and cross-check reported values."""
    return regression.estimate_air_index(Warehouse.open(spark, data_dir).read(EVENT))
