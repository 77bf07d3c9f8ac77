"""Jobs that detect anomalous readings and faulty devices in historical data."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from streetgauge.functions.clock import HOUR
from streetgauge.operators import anomalies
from streetgauge.operators.anomalies import BASELINE_WINDOW, SIGMA_THRESHOLD
from streetgauge.sources.schemas import ALERT_TYPE, READING, REGISTRY, SENSOR
from streetgauge.sources.warehouse import Warehouse


def flag_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    hours: int = BASELINE_WINDOW // HOUR,
    sigma: float = SIGMA_THRESHOLD,
) -> DataFrame:
    """Rescore each reading against its sensor's baseline over the previous ``hours``, ignoring stored flags."""
    flagged = anomalies.flag_anomalies(
        _read_measurements(Warehouse.open(spark, data_dir)),
        span=hours * HOUR,
        sigma=sigma,
    )
    return flagged.select(
        "reading_id",
        "sensor_id",
        "baseline_count",
        "baseline_avg",
        "baseline_std",
        "is_anomaly",
    )


def raise_alerts(
    spark: SparkSession, data_dir: str, *, threshold: Decimal | None = None
) -> DataFrame:
    """Build an open alert for each reading that violates the three-sigma rule, without persisting it."""
    warehouse = Warehouse.open(spark, data_dir)
    flagged = anomalies.flag_anomalies(_read_measurements(warehouse))
    return anomalies.build_anomaly_alerts(
        flagged, warehouse.read(ALERT_TYPE), threshold
    )


def threshold_breach_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that exceed their sensor's warning or critical threshold in the registry."""
    warehouse = Warehouse.open(spark, data_dir)
    return anomalies.find_threshold_breaches(
        *map(warehouse.read, (READING, SENSOR, REGISTRY))
    )


def implausible_reading_alerts(
    spark: SparkSession, data_dir: str, *, factor: int = 20
) -> DataFrame:
    """Find extreme outliers per sensor, such as error codes, using the median absolute deviation (MAD)."""
    return anomalies.find_mad_outliers(
        Warehouse.open(spark, data_dir).read(READING), factor
    )


def stuck_sensor_runs(
    spark: SparkSession, data_dir: str, *, min_instants: int = 6
) -> DataFrame:
    """Find runs in which a sensor reported a constant value, which the three-sigma rule cannot detect."""
    return anomalies.find_stuck_runs(
        Warehouse.open(spark, data_dir).read(READING), min_instants
    )


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each sensor's consecutive flagged readings into episodes."""
    return anomalies.find_anomaly_episodes(
        Warehouse.open(spark, data_dir).read(READING)
    )


def _read_measurements(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(READING).select(
        "reading_id", "sensor_id", "reading_value", "reading_at"
    )
