"""Sensor fleet metadata: enrichment, code lookups, hierarchy and per-city JSON documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    length,
    lit,
    overlay,
    sort_array,
    struct,
    substring,
    to_json,
    when,
)

from streetgauge.functions.clock import ISO_TIMESTAMP_OPTIONS
from streetgauge.functions.text import normalize_code
from streetgauge.plans.joins import skew_join
from streetgauge.plans.lists import concat_ordered
from streetgauge.plans.running import with_running_totals
from streetgauge.plans.staging import materialize

PATH_SEPARATOR = " > "
MAX_PATH_LENGTH = 500

_JSON_OPTIONS = {**ISO_TIMESTAMP_OPTIONS, "ignoreNullFields": "true"}


def with_sensor_type(
    sensors: DataFrame, sensor_types: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on ``sensor_type_id`` to add the ``sensor_type`` code and ``unit`` columns."""
    type_lookup = sensor_types.select(
        "sensor_type_id", col("type_code").alias("sensor_type"), "unit"
    )
    return sensors.join(type_lookup, "sensor_type_id", how)


def enrich_sensors(
    sensors: DataFrame, sensor_types: DataFrame, cities: DataFrame
) -> DataFrame:
    """Add type and city attributes for reporting, dropping sensors with no matching type or city."""
    base_sensors = sensors.select(
        "sensor_id", "sensor_code", "sensor_type_id", "city_id", "is_active"
    )
    return with_sensor_type(base_sensors, sensor_types).join(
        cities.select("city_id", "city_name", "country_id"), "city_id"
    )


def build_sensor_code_lookup(sensors: DataFrame) -> DataFrame:
    """Return the lowest ``sensor_id`` and the lowest active ``sensor_id`` for each ``code_key``."""
    return sensors.groupBy(normalize_code("sensor_code").alias("code_key")).agg(
        F.min("sensor_id").alias("sensor_id"),
        F.min(when(col("is_active"), col("sensor_id"))).alias("active_sensor_id"),
    )


def build_sensor_hierarchy(
    countries: DataFrame, cities: DataFrame, fleet: DataFrame
) -> DataFrame:
    """Build the country > city > sensor type > sensor hierarchy, sorted by path.

    A type appears under a city that has any sensor of that type, but only active sensors appear as leaf nodes.
    """
    levels = ["country_name", "city_name", "sensor_type", "sensor_code"]
    fleet_with_country = fleet.join(countries, "country_id")

    def build_nodes(df: DataFrame, depth: int) -> DataFrame:
        return df.select(
            concat(lit("  " * depth), levels[depth]).alias("tree_node"),
            lit(depth).alias("depth"),
            substring(
                concat_ws(PATH_SEPARATOR, *levels[: depth + 1]), 1, MAX_PATH_LENGTH
            ).alias("path"),
        )

    return (
        build_nodes(countries, 0)
        .union(build_nodes(cities.join(countries, "country_id"), 1))
        .union(build_nodes(fleet_with_country.select(*levels[:3]).distinct(), 2))
        .union(build_nodes(fleet_with_country.filter("is_active"), 3))
        .orderBy("path", "depth", "tree_node")
    )


def build_city_documents(
    cities: DataFrame, fleet: DataFrame, latest_readings: DataFrame
) -> DataFrame:
    """Build one JSON document per city with its active sensors, sorted by id, and their latest readings."""
    active_sensors = _join_active_sensors_to_latest(fleet, latest_readings)
    sensor_lists = concat_ordered(
        active_sensors,
        ["city_id"],
        "sensor_id",
        to_json(_sensor_struct(), _JSON_OPTIONS),
        ",",
        "sensors",
    )
    city_stats = active_sensors.groupBy("city_id").agg(
        *_sensor_count_aggs(), F.max("last_reading_at").alias("newest_reading_at")
    )
    city_json = to_json(struct(*_city_json_fields()))
    sensors_fragment = concat(lit(',"Sensors":['), "sensors", lit("]"))
    json_with_sensors = overlay(city_json, sensors_fragment, length(city_json), 0)
    return (
        cities.join(city_stats, "city_id", "left")
        .join(sensor_lists, "city_id", "left")
        .fillna(0, ["sensor_count", "reporting_count"])
        .select(
            *city_stats.columns,
            coalesce(json_with_sensors, city_json).alias("city_json"),
        )
    )


def build_city_document_parts(
    cities: DataFrame, fleet: DataFrame, latest_readings: DataFrame, part_size: int
) -> DataFrame:
    """Build city documents in numbered parts of up to ``part_size`` sensors.

    Unlike ``build_city_documents``, no task has to hold a whole city. A city without active sensors has one part.
    """
    if part_size < 1:
        raise ValueError("A part must have room for a sensor.")
    active_sensors = _join_active_sensors_to_latest(fleet, latest_readings)

    def count_parts(sensor_count: Column) -> Column:
        return call_function(
            "div", sensor_count + (part_size - 1), lit(part_size)
        ).cast("int")

    numbered = with_running_totals(
        active_sensors, ["city_id"], ["sensor_id"], {"number": lit(1)}
    )
    parts = numbered.groupBy(
        "city_id", count_parts(col("number")).alias("part_number")
    ).agg(
        *_sensor_count_aggs(),
        F.min("sensor_id").alias("first_sensor_id"),
        F.max("sensor_id").alias("last_sensor_id"),
        F.max("last_reading_at").alias("newest_reading_at"),
        sort_array(collect_list(_sensor_struct())).alias("Sensors"),
    )
    part_counts = active_sensors.groupBy("city_id").agg(
        count_parts(count("*")).alias("part_count")
    )
    part_fields = [
        col("part_number").alias("PartNumber"),
        col("part_count").alias("PartCount"),
    ]
    # Spark can split a large city's skewed partition in an inner join, but not on the right side of a left join.
    return (
        skew_join(parts, cities.join(part_counts, "city_id"), "city_id")
        .unionByName(
            cities.join(part_counts, "city_id", "left_anti"), allowMissingColumns=True
        )
        .fillna(
            {"part_number": 1, "part_count": 1, "sensor_count": 0, "reporting_count": 0}
        )
        .withColumn(
            "part_json",
            to_json(
                struct(*_city_json_fields(), *part_fields, "Sensors"), _JSON_OPTIONS
            ),
        )
        .select(
            "city_id", "part_number", "part_count", *parts.columns[2:-1], "part_json"
        )
    )


def _join_active_sensors_to_latest(
    fleet: DataFrame, latest_readings: DataFrame
) -> DataFrame:
    return materialize(
        fleet.filter("is_active").join(latest_readings, "sensor_id", "left")
    )


def _sensor_count_aggs() -> list[Column]:
    return [
        count("*").alias("sensor_count"),
        count("last_reading_at").alias("reporting_count"),
    ]


def _city_json_fields() -> list[Column]:
    return [col("city_id").alias("CityID"), col("city_name").alias("CityName")]


def _sensor_struct() -> Column:
    reading = struct(
        col("latest_value").alias("ReadingValue"),
        col("last_reading_at").alias("ReadingAt"),
        col("latest_is_anomaly").alias("IsAnomaly"),
    )
    return struct(
        col("sensor_id").alias("SensorID"),
        col("sensor_code").alias("SensorCode"),
        col("sensor_type").alias("SensorType"),
        when(col("last_reading_at").isNotNull(), reading).alias("LatestReading"),
    )
