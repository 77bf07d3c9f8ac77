"""Spatial interpolation of readings onto a latitude/longitude grid using inverse distance weighting (IDW)."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sequence,
    sin,
    sqrt,
)

from streetgauge.functions.clock import utc_date
from streetgauge.functions.geo import EARTH_RADIUS_M, great_circle_m, latitude_span
from streetgauge.operators.rollups import aggregate_sensor_totals
from streetgauge.operators.spatial import get_geolocated_sensors

# Distances are clamped to this minimum so a sensor at the centre of a cell does not get infinite weight.
MIN_DISTANCE_M = 10.0


def interpolate_daily_grid(
    readings: DataFrame, sensors: DataFrame, radius_m: float, cells_per_degree: int
) -> DataFrame:
    """Estimate each cell's daily value from the daily means of sensors within ``radius_m`` of its centre.

    Means are weighted by inverse squared distance, and anomalous readings are excluded. Sensors are aggregated by
    location first, and each location is then exploded into its nearby cells. This avoids a spatial join and lets
    dense clusters of sensors be partially aggregated before the shuffle.
    """
    daily_totals = aggregate_sensor_totals(
        readings.filter("NOT is_anomaly"), map_date=utc_date("reading_at")
    )
    daily_mean = col("value_sum").cast("double") / col("reading_count")
    locations = (
        daily_totals.join(get_geolocated_sensors(sensors), "sensor_id")
        .groupBy("map_date", "lon", "lat")
        .agg(count("*").alias("sensors"), F.sum(daily_mean).alias("means"))
    )
    weight = 1 / greatest("metres", lit(MIN_DISTANCE_M)) ** 2
    return (
        _with_cells_in_radius(locations, radius_m, cells_per_degree)
        .groupBy("map_date", "grid_row", "grid_col")
        .agg(
            F.sum("sensors").alias("sensor_count"),
            (F.sum(weight * col("means")) / F.sum(weight * col("sensors"))).alias(
                "estimated_value"
            ),
        )
    )


def _with_cells_in_radius(
    locations: DataFrame, radius_m: float, cells_per_degree: int
) -> DataFrame:
    """Explode each location into the grid cells within ``radius_m``.

    Each grid row spans the circle's width at that latitude, wrapping across the antimeridian or around a pole.
    """
    lon = col("lon")
    lat = col("lat")
    num_grid_cols = 360 * cells_per_degree

    def cell_index(degrees: Column) -> Column:
        return floor(degrees * cells_per_degree).cast("int")

    def cell_centre(index_col: str) -> Column:
        return (col(index_col) + 0.5) / cells_per_degree

    first_row = greatest(
        cell_index(lat - latitude_span(radius_m)), lit(-90 * cells_per_degree)
    )
    last_row = least(
        cell_index(lat + latitude_span(radius_m)), lit(90 * cells_per_degree - 1)
    )

    # The haversine formula, solved for the difference in longitude.
    lon_term = (
        math.sin(radius_m / EARTH_RADIUS_M / 2) ** 2
        - sin(radians(cell_centre("grid_row") - lat) / 2) ** 2
    )
    hav_delta_lon = greatest(lon_term, lit(0.0)) / (
        cos(radians(lat)) * cos(radians(cell_centre("grid_row")))
    )
    half_width = F.degrees(2 * asin(sqrt(least(hav_delta_lon, lit(1.0)))))
    first_col = cell_index(lon - half_width)
    last_col = least(cell_index(lon + half_width), first_col + num_grid_cols - 1)
    return (
        locations.withColumn("grid_row", explode(sequence(first_row, last_row)))
        .withColumn("unwrapped", explode(sequence(first_col, last_col)))
        .withColumn(
            "grid_col",
            pmod(col("unwrapped") + num_grid_cols // 2, lit(num_grid_cols))
            - num_grid_cols // 2,
        )
        .withColumn(
            "metres",
            great_circle_m(lon, lat, cell_centre("grid_col"), cell_centre("grid_row")),
        )
        .filter(col("metres") <= radius_m)
    )
