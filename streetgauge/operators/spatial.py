"""Geospatial operators: nearest-neighbour search, sensor and alert clustering, and anomaly corroboration."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    greatest,
    lag,
    least,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    unix_micros,
    when,
)

from streetgauge.functions.clock import floor_div, micros
from streetgauge.functions.geo import (
    AXES,
    to_cartesian,
    chord_m,
    great_circle_m,
    has_valid_coordinates,
)
from streetgauge.plans.joins import skew_join
from streetgauge.plans.proximity import (
    bounding_box,
    find_boxes_in_radius,
    grid_cell,
    max_box_distance_m,
    cluster_points,
    explode_neighbour_cells,
)
from streetgauge.plans.running import with_preceding_totals
from streetgauge.plans.staging import checkpoint

NEARBY_RADIUS_M = 1_000.0
COOCCURRENCE_WINDOW = timedelta(minutes=30)

# Number of grid levels in the nearest-neighbour search. Each level divides the cell size by three.
_GRID_LEVELS = 11


def get_geolocated_sensors(sensors: DataFrame) -> DataFrame:
    """Return the sensors with valid coordinates, as ``lon`` and ``lat`` and as Cartesian ``x``, ``y`` and ``z``."""
    # Normalize longitude at the poles and the antimeridian so each location has a single representation.
    lon = expr(
        "double(CASE WHEN abs(latitude) = 90 THEN 0 WHEN longitude = -180 THEN 180 ELSE longitude END)"
    )
    return (
        sensors.filter(has_valid_coordinates(col("longitude"), col("latitude")))
        .select(
            "sensor_id",
            "sensor_type_id",
            lon.alias("lon"),
            col("latitude").cast("double").alias("lat"),
        )
        .withColumns(to_cartesian(col("lon"), col("lat")))
    )


def find_nearest_sensors(
    sensors: DataFrame, k: int = 3, radius_m: float = 10_000.0
) -> DataFrame:
    """Find each active sensor's ``k`` nearest active neighbours of the same type within ``radius_m``.

    Distances are rounded to the millimetre for ranking, with ties broken by id. The search runs once per location,
    with a radius that shrinks as local density rises, so the cost is linear in the sensor count, not quadratic.
    """
    site_keys = ["sensor_type_id", "lon", "lat"]
    geolocated = get_geolocated_sensors(sensors.filter("is_active"))
    # Co-located sensors tie on distance, so only the lowest ids at a location can be selected. Keep `k + 1`
    # candidates throughout, because a sensor may match itself.
    site_rank = row_number().over(Window.partitionBy(*site_keys).orderBy("sensor_id"))
    candidates = checkpoint(
        geolocated.withColumn("at_site", site_rank).filter(col("at_site") <= k + 1)
    )

    distance = great_circle_m(
        col("lon"), col("lat"), col("other.lon"), col("other.lat")
    )
    distance_window = Window.partitionBy(*site_keys).orderBy(
        floor(col("distance_m") * 1000 + 0.5), "neighbour_id"
    )
    nearest_by_site = (
        _find_neighbour_candidates(candidates, k + 1, radius_m)
        .select(
            *site_keys,
            col("other.sensor_id").alias("neighbour_id"),
            distance.alias("distance_m"),
        )
        .filter(col("distance_m") <= radius_m)
        .withColumn("place", row_number().over(distance_window))
        .filter(col("place") <= k + 1)
        .groupBy(*site_keys)
        .agg(
            sort_array(
                collect_list(struct("place", "neighbour_id", "distance_m"))
            ).alias("shortlist")
        )
    )
    neighbours = F.filter(
        "shortlist", lambda entry: entry["neighbour_id"] != col("sensor_id")
    )
    return (
        skew_join(geolocated, nearest_by_site, site_keys)
        .select(
            "sensor_id", posexplode(F.slice(neighbours, 1, k)).alias("index", "entry")
        )
        .selectExpr(
            "sensor_id",
            "index + 1 AS neighbour_rank",
            "entry.neighbour_id",
            "entry.distance_m / 1000 AS distance_km",
        )
    )


def cluster_sensors_into_zones(
    sensors: DataFrame, radius_m: float = NEARBY_RADIUS_M
) -> DataFrame:
    """Cluster active sensors into zones: connected components that link sensors at most ``radius_m`` apart."""
    points = get_geolocated_sensors(sensors.filter("is_active")).withColumns(
        {"point_id": col("sensor_id"), "at": lit(0), "scope": lit(0)}
    )
    members = checkpoint(
        cluster_points(points, radius_m).select("sensor_id", "sensor_type_id", "group")
    )
    zones = members.groupBy("group").agg(
        F.min("sensor_id").alias("zone_id"),
        count("*").alias("zone_size"),
        count_distinct("sensor_type_id").alias("zone_type_count"),
    )
    return skew_join(members, zones, "group").drop("group", "sensor_type_id")


def alert_incidents(
    alerts: DataFrame,
    sensors: DataFrame,
    radius_m: float = NEARBY_RADIUS_M,
    time_window: timedelta = COOCCURRENCE_WINDOW,
) -> DataFrame:
    """Cluster alerts into incidents: connected components that link alerts close in both space and time.

    Alerts from a sensor without valid coordinates link only to other alerts from that sensor.
    """
    points = (
        alerts.select("alert_id", "sensor_id", "alert_raised_at")
        .join(
            get_geolocated_sensors(sensors).select("sensor_id", *AXES),
            "sensor_id",
            "left",
        )
        .withColumns(
            {
                "point_id": col("alert_id"),
                "at": unix_micros("alert_raised_at"),
                "scope": when(
                    col("x").isNull(), col("sensor_id").cast("string")
                ).otherwise("located"),
            }
        )
        .fillna(0, list(AXES))
    )
    clustered = cluster_points(points, radius_m, micros(time_window))
    members = checkpoint(
        clustered.select("alert_id", "sensor_id", "alert_raised_at", "group")
    )
    incidents = members.groupBy("group").agg(
        F.min("alert_id").alias("incident_id"),
        count("*").alias("alert_count"),
        count_distinct("sensor_id").alias("sensor_count"),
        F.min("alert_raised_at").alias("started_at"),
        F.max("alert_raised_at").alias("ended_at"),
    )
    return skew_join(members.select("alert_id", "group"), incidents, "group").drop(
        "group"
    )


def anomaly_corroboration(
    readings: DataFrame,
    sensors: DataFrame,
    radius_m: float = NEARBY_RADIUS_M,
    time_window: timedelta = COOCCURRENCE_WINDOW,
) -> DataFrame:
    """For each anomalous reading, count the other sensors with an anomaly within ``radius_m`` and ``time_window``.

    Matching pairs are never materialized. Each box from ``plans.proximity`` keeps a running count of its sensors
    that are currently within ``time_window`` of an anomaly, and each reading sums the counts of the boxes in range.
    """
    window_micros = micros(time_window)
    anomalies = checkpoint(
        readings.filter("is_anomaly").select(
            "reading_id", "sensor_id", unix_micros("reading_at").alias("at")
        )
    )
    anomaly_points = checkpoint(
        anomalies.select("sensor_id", "at")
        .distinct()
        .join(get_geolocated_sensors(sensors).drop("lon", "lat"), "sensor_id")
        .withColumn("lane", floor_div(col("at"), window_micros))
    )
    # A sensor can corroborate readings in its anomaly's time bucket and the two adjacent buckets.
    sites = anomaly_points.select(
        explode(expr("sequence(lane - 1, lane + 1)")).alias("lane"), *AXES
    ).distinct()
    boxes_by_level = find_boxes_in_radius(
        anomaly_points.withColumn("until", lit(0)),
        sites.withColumns({"site_id": lit(0), "since": lit(0)}),
        radius_m,
    )

    queries = reduce(DataFrame.union, boxes_by_level.values()).select(
        "sensor_id", "sensor_type_id", "cube", "at"
    )
    deltas = _build_corroboration_deltas(anomaly_points, window_micros).select(
        "sensor_id",
        "sensor_type_id",
        explode(array(*[grid_cell(radius_m, level) for level in boxes_by_level])).alias(
            "cube"
        ),
        "at",
        "change",
    )
    # Each box has an overall count and a count per sensor type.
    counter_key = explode(array(lit("all"), col("sensor_type_id").cast("string")))
    timeline = checkpoint(
        queries.unionByName(deltas, allowMissingColumns=True)
    ).withColumn("tally", counter_key)
    counts = (
        with_preceding_totals(
            timeline,
            ["cube", "tally"],
            "at",
            "sensor_id",
            sums={"witnesses": col("change")},
        )
        .filter("change IS NULL")
        .groupBy("sensor_id", "at")
        .agg(
            expr("sum(witnesses) FILTER (WHERE tally = 'all') - 1 AS witness_count"),
            expr("sum(witnesses) FILTER (WHERE tally != 'all') - 1 AS same_type_count"),
        )
    )
    return skew_join(anomalies, counts, ["sensor_id", "at"]).select(
        "reading_id", "sensor_id", "witness_count", "same_type_count"
    )


def _build_corroboration_deltas(
    anomaly_points: DataFrame, window_micros: int
) -> DataFrame:
    """Emit a ``change`` of +1 just before each corroboration interval of a sensor, and -1 at its inclusive end."""
    intervals = anomaly_points.groupBy(
        "sensor_id", "sensor_type_id", *AXES, "lane"
    ).agg(
        (F.min("at") - window_micros - 1).alias("begins"),
        (F.max("at") + window_micros).alias("ends"),
    )
    previous_end = lag("ends").over(Window.partitionBy("sensor_id").orderBy("lane"))
    return intervals.withColumn("begins", greatest("begins", previous_end)).selectExpr(
        "*", "stack(2, begins, 1, ends, -1) AS (at, change)"
    )


def _find_neighbour_candidates(
    candidates: DataFrame, k: int, radius_m: float
) -> DataFrame:
    """Join each location to a small set of candidates (``other``) guaranteed to include its ``k`` nearest.

    A grid cell containing the location and at least ``k`` candidates gives an upper bound on the search radius.
    The search then uses the finest grid whose cells are at least that wide. Only a few locations can probe any
    one cell, because a denser group would have produced a tighter bound.
    """
    # A 2 mm tolerance retains candidates that tie after rounding.
    tolerance_m = 0.002
    max_radius = chord_m(radius_m) + tolerance_m
    cell_size_sql = f"({max_radius!r}D / pow(3, grid))"
    cell_cols = {
        f"cell_{axis}": expr(f"floor({axis} / {cell_size_sql})") for axis in AXES
    }
    cell_keys = ["sensor_type_id", "grid", *cell_cols]
    gridded = candidates.withColumn(
        "grid", explode(lit(list(range(_GRID_LEVELS))))
    ).withColumns(cell_cols)

    dense_cells = (
        gridded.groupBy(*cell_keys)
        .agg(count("*").alias("size"), *bounding_box())
        .filter(f"size >= {k}")
    )
    queries = (
        skew_join(gridded.filter("at_site = 1"), dense_cells, cell_keys, "left")
        .groupBy("sensor_type_id", "lon", "lat", *AXES)
        .agg(
            least(F.min(max_box_distance_m()) + tolerance_m, lit(max_radius)).alias(
                "radius"
            )
        )
        .withColumn(
            "grid",
            expr(
                f"int(least(floor(log(3, {max_radius!r}D / radius)), {_GRID_LEVELS - 1}))"
            ),
        )
    )
    neighbours = gridded.select(
        *cell_keys, struct("sensor_id", "lon", "lat", *AXES).alias("other")
    )
    squared_distance_sql = " + ".join(f"pow({axis} - other.{axis}, 2)" for axis in AXES)
    return (
        explode_neighbour_cells(queries, "radius", cell_size_sql)
        .join(neighbours, cell_keys)
        .filter(f"sqrt({squared_distance_sql}) <= radius")
    )
