"""Geospatial jobs that analyse sensor locations and correlate alerts and anomalies across nearby sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streetgauge.functions.clock import MINUTE
from streetgauge.functions.text import matches_code
from streetgauge.operators import maps, spatial
from streetgauge.operators.fleet import with_sensor_type
from streetgauge.operators.spatial import NEARBY_RADIUS_M, COOCCURRENCE_WINDOW
from streetgauge.sources.schemas import ALERT, READING, SENSOR, SENSOR_TYPE
from streetgauge.sources.warehouse import Warehouse


def nearest_sensors(
    spark: SparkSession, data_dir: str, *, count: int = 3, metres: float = 10_000.0
) -> DataFrame:
    """Find each active sensor's nearest neighbours of the same type, for use as fallbacks."""
    return spatial.find_nearest_sensors(
        Warehouse.open(spark, data_dir).read(SENSOR), count, metres
    )


def sensor_zones(
    spark: SparkSession, data_dir: str, *, metres: float = NEARBY_RADIUS_M
) -> DataFrame:
    """Cluster active sensors into zones of contiguous coverage."""
    return spatial.cluster_sensors_into_zones(
        Warehouse.open(spark, data_dir).read(SENSOR), metres
    )


def alert_incidents(
    spark: SparkSession,
    data_dir: str,
    *,
    metres: float = NEARBY_RADIUS_M,
    minutes: int = COOCCURRENCE_WINDOW // MINUTE,
) -> DataFrame:
    """Cluster alerts that are close in space and time into incidents."""
    warehouse = Warehouse.open(spark, data_dir)
    return spatial.alert_incidents(
        warehouse.read(ALERT), warehouse.read(SENSOR), metres, minutes * MINUTE
    )


def anomaly_corroboration(
    spark: SparkSession,
    data_dir: str,
    *,
    metres: float = NEARBY_RADIUS_M,
    minutes: int = COOCCURRENCE_WINDOW // MINUTE,
) -> DataFrame:
    """For each flagged reading, count nearby sensors with a co-occurring anomaly. Zero suggests a device fault."""
    warehouse = Warehouse.open(spark, data_dir)
    return spatial.anomaly_corroboration(
        warehouse.read(READING), warehouse.read(SENSOR), metres, minutes * MINUTE
    )


def air_quality_map(
    spark: SparkSession,
    data_dir: str,
    *,
    metres: float = 2_000.0,
    cells_per_degree: int = 100,
) -> DataFrame:
    """Interpolate daily air quality for every grid cell within ``metres`` of a sensor."""
    warehouse = Warehouse.open(spark, data_dir)
    sensors = with_sensor_type(warehouse.read(SENSOR), warehouse.read(SENSOR_TYPE))
    air_sensors = sensors.filter(matches_code("sensor_type", "AIR_QUALITY"))
    return maps.interpolate_daily_grid(
        warehouse.read(READING), air_sensors, metres, cells_per_degree
    )
