"""Queries over the nested registry documents. Any field may be missing, and a code may have multiple documents."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_size,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    get,
    inline,
    lit,
    size,
    struct,
    when,
)

from streetgauge.functions.geo import (
    great_circle_m,
    has_valid_coordinates,
    latitude_span,
)
from streetgauge.functions.text import normalize_code, tokenize
from streetgauge.operators.fleet import with_sensor_type

# BM25 term saturation and length normalisation (Robertson and Zaragoza, 2009).
BM25_K1 = 1.2
BM25_B = 0.75


def flatten_registry(registry: DataFrame) -> DataFrame:
    """Flatten registry documents, replacing the tags array with a tag count."""
    return registry.select(
        "registry_id",
        "sensor_code",
        "sensor_type",
        "description",
        col("city.code").alias("city_code"),
        col("city.name").alias("city_name"),
        col("city.country").alias("country_code"),
        get("geo_location.coordinates", 0).alias("longitude"),
        get("geo_location.coordinates", 1).alias("latitude"),
        "unit",
        "thresholds.warning",
        "thresholds.critical",
        "is_active",
        "installed_at",
        array_size("tags").alias("tag_count"),
    )


def list_active_sensors(registry: DataFrame) -> DataFrame:
    """Return active documents, sorted by city name and sensor code."""
    active = (
        flatten_registry(registry).filter("is_active").drop("is_active", "tag_count")
    )
    return active.orderBy("city_name", "sensor_code", "registry_id")


def sensors_near(
    registry: DataFrame, longitude: float, latitude: float, radius_m: float
) -> DataFrame:
    """Return active documents within ``radius_m`` metres of a point, nearest first."""
    lon, lat = col("longitude"), col("latitude")
    in_lat_range = F.abs(lat - latitude) <= latitude_span(radius_m + 1)
    distance_m = great_circle_m(lit(longitude), lit(latitude), lon, lat)
    return (
        flatten_registry(registry)
        .filter(
            col("is_active")
            & in_lat_range
            & has_valid_coordinates(lon, lat)
            & (distance_m <= radius_m)
        )
        .select(
            "registry_id",
            "sensor_code",
            "sensor_type",
            "description",
            "city_name",
            (distance_m / 1000).alias("distance_km"),
        )
        .orderBy("distance_km", "registry_id")
    )


def search_sensors(registry: DataFrame, query: str) -> DataFrame:
    """Return documents whose description or city name contains any query term, ranked by BM25 score.

    One scan collects corpus statistics for the query terms and a second scores each document within its
    partition, so tokens are never shuffled.
    """
    terms = (
        registry.sparkSession.range(1)
        .select(array_distinct(tokenize(lit(query))))
        .first()[0]
    )
    term_counts = registry.withColumn(
        "words", tokenize(concat_ws(" ", "description", "city.name"))
    ).select(
        "registry_id",
        "sensor_code",
        "description",
        inline(array(_term_frequencies(terms))),
    )
    term_freqs = [col(f"tf{i}") for i in range(len(terms))]
    doc_count, avg_doc_length, *doc_freqs = term_counts.agg(
        count("*"), avg("length"), *[count_if(tf > 0) for tf in term_freqs]
    ).first()

    length_norm = BM25_K1 * (
        1 - BM25_B + BM25_B * col("length") / (avg_doc_length or 1.0)
    )
    score = lit(0.0)
    for tf, doc_freq in zip(term_freqs, doc_freqs, strict=True):
        score += (
            math.log(1 + (doc_count - doc_freq + 0.5) / (doc_freq + 0.5))
            * tf
            * (BM25_K1 + 1)
            / (tf + length_norm)
        )
    return (
        term_counts.select(
            "registry_id", "sensor_code", "description", score.alias("score")
        )
        .filter("score > 0")
        .orderBy(desc("score"), "registry_id")
    )


def reconcile_registry(
    sensors: DataFrame, sensor_types: DataFrame, cities: DataFrame, registry: DataFrame
) -> DataFrame:
    """For each code, compare the sensor with the lowest id against the latest registry document."""
    normalized_code = normalize_code("sensor_code").alias("sensor_code")
    sensors_by_code = (
        with_sensor_type(sensors, sensor_types, "left")
        .join(cities, "city_id", "left")
        .groupBy(normalized_code)
        .agg(
            F.min(struct("sensor_id", "sensor_type", "city_name", "is_active")).alias(
                "sensor"
            )
        )
    )
    documents_by_code = (
        flatten_registry(registry)
        .filter("sensor_code IS NOT NULL")
        .groupBy(normalized_code)
        .agg(
            F.max(struct("registry_id", "sensor_type", "city_name", "is_active")).alias(
                "document"
            ),
            count("*").alias("document_count"),
        )
    )
    sensor = col("sensor")
    document = col("document")
    type_differs, city_differs, active_differs = (
        when(
            sensor.isNotNull() & document.isNotNull(),
            ~sensor[field].eqNullSafe(document[field]),
        )
        for field in ("sensor_type", "city_name", "is_active")
    )
    status = (
        when(document.isNull(), "table_only")
        .when(sensor.isNull(), "registry_only")
        .when(type_differs | city_differs | active_differs, "mismatch")
        .otherwise("match")
    )
    return sensors_by_code.join(documents_by_code, "sensor_code", "full").select(
        "sensor_code",
        "sensor.sensor_id",
        "document.registry_id",
        coalesce("document_count", lit(0)).alias("document_count"),
        type_differs.alias("type_differs"),
        city_differs.alias("city_differs"),
        active_differs.alias("active_differs"),
        status.alias("status"),
    )


def _term_frequencies(terms: list[str]) -> Column:
    doc_length = size("words")
    term_freqs = [
        (doc_length - size(array_remove("words", term))).alias(f"tf{i}")
        for i, term in enumerate(terms)
    ]
    return struct(doc_length.alias("length"), *term_freqs)
