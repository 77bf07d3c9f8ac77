"""Coordinate and distance calculations using a spherical Earth model."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, coalesce, cos, lit, radians, sin, sqrt, when

EARTH_RADIUS_M = 6_378_100.0
AXES = ("x", "y", "z")


def has_valid_coordinates(longitude: Column, latitude: Column) -> Column:
    """Return true if both coordinates are non-null and in range."""
    return coalesce(
        longitude.between(-180, 180) & latitude.between(-90, 90), lit(False)
    )


def great_circle_m(
    lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column
) -> Column:
    """Return the haversine distance in metres."""
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(sin(radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term
    return (
        2 * EARTH_RADIUS_M * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def to_cartesian(longitude: Column, latitude: Column) -> dict[str, Column]:
    """Convert to Earth-centred ``x``, ``y`` and ``z`` coordinates in metres.

    Grids built on these coordinates need no special handling at the antimeridian or the poles.
    """
    lon = radians(longitude)
    lat = radians(latitude)
    xy_radius = EARTH_RADIUS_M * cos(lat)
    return {
        "x": xy_radius * cos(lon),
        "y": xy_radius * sin(lon),
        "z": EARTH_RADIUS_M * sin(lat),
    }


def chord_m(distance_m: float) -> float:
    """Convert a great-circle distance to the straight-line chord length, both in metres."""
    return (
        2
        * EARTH_RADIUS_M
        * math.sin(min(distance_m / (2 * EARTH_RADIUS_M), math.pi / 2))
    )


def latitude_span(distance_m: float) -> float:
    """Return the maximum latitude difference, in degrees, over a great-circle distance of ``distance_m``."""
    return math.degrees(distance_m / EARTH_RADIUS_M)
