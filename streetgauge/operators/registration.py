"""Sync the sensor table from the registry, the upstream source of device metadata."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    get,
    inline_outer,
    length,
    lit,
    min_by,
    struct,
    substring,
    when,
)

from streetgauge.functions.clock import timestamp_lit
from streetgauge.functions.geo import has_valid_coordinates
from streetgauge.functions.text import normalize_code, is_blank
from streetgauge.plans.joins import skew_join
from streetgauge.plans.staging import materialize
from streetgauge.sources.schemas import (
    ALERT,
    CITY,
    COUNTRY,
    READING,
    REJECTED_REGISTRATION,
    REGISTRY,
    SENSOR,
    SENSOR_TYPE,
)
from streetgauge.sources.warehouse import Warehouse

MAX_CODE_LENGTH = 50
MAX_LOCATION_LENGTH = 255


def register_sensors(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Upsert one sensor per code from its latest document, and return every document's ``outcome``.

    An existing sensor takes only the document's active flag and coordinates, and is ``updated`` or ``unchanged``. A new
    sensor is ``added`` if its type and city exist, and ``unresolved`` otherwise. Older documents are ``superseded``,
    and those with a blank or overlong code are marked ``bad_code``. The sensor table is updated in a single write, so
    reruns are idempotent. ``REJECTED_REGISTRATION`` holds the documents rejected by the most recent run.
    """
    table = warehouse.table(SENSOR)
    sensors = warehouse.read(SENSOR)
    registry = warehouse.read(REGISTRY)
    keyed = registry.withColumn("code_key", normalize_code("sensor_code"))
    latest_ids = keyed.groupBy("code_key").agg(F.max("registry_id").alias("newest_id"))
    is_invalid_code = is_blank(col("sensor_code")) | (
        length("sensor_code") > MAX_CODE_LENGTH
    )
    latest_documents = skew_join(keyed, latest_ids, "code_key").filter(
        (col("registry_id") == col("newest_id")) & ~is_invalid_code
    )
    registrations = materialize(
        _resolve_registrations(
            _with_references(latest_documents, sensors, warehouse), as_of
        )
    )

    def filter_by_outcome(*outcomes: str) -> DataFrame:
        return registrations.filter(col("outcome").isin(*outcomes))

    inserts = filter_by_outcome("added")
    if not inserts.isEmpty():
        inserts = table.with_new_ids(
            inserts, above=_get_max_referenced_sensor_id(warehouse)
        )
    upserts = inserts.union(filter_by_outcome("updated"))
    outcomes = registry.select(
        "registry_id",
        when(is_invalid_code, "bad_code").otherwise("superseded").alias("left_out"),
    )
    outcomes = outcomes.join(
        upserts.union(filter_by_outcome("unchanged", "unresolved")),
        "registry_id",
        "left",
    )
    outcomes = outcomes.withColumn("outcome", coalesce("outcome", "left_out")).drop(
        "left_out", "created_at"
    )

    rejections = outcomes.filter("outcome IN ('bad_code', 'unresolved')").selectExpr(
        "registry_id", "outcome AS reason"
    )
    warehouse.table(REJECTED_REGISTRATION).replace(
        registry.join(rejections, "registry_id")
    )
    if not upserts.isEmpty():
        table.replace(
            sensors.join(upserts, "sensor_id", "left_anti").union(
                SENSOR.conform(upserts)
            )
        )
    return outcomes


def _get_max_referenced_sensor_id(warehouse: Warehouse) -> int:
    """Return the highest ``sensor_id`` in readings and alerts, so new sensors never reuse an orphaned id."""
    fact_tables = [
        warehouse.read(spec) for spec in (READING, ALERT) if warehouse.can_read(spec)
    ]
    return max(
        (df.agg(F.max("sensor_id")).first()[0] or 0 for df in fact_tables), default=0
    )


def _with_references(
    documents: DataFrame, sensors: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Look up each document's existing sensor (``known``), type and city, using the lowest id if several match."""
    cities = warehouse.read(CITY).join(warehouse.read(COUNTRY), "country_id")
    lookups = {
        "code_key": sensors.groupBy(normalize_code("sensor_code")).agg(
            min_by(struct("*"), "sensor_id").alias("known")
        ),
        "type_key": warehouse.read(SENSOR_TYPE)
        .groupBy(normalize_code("type_code"))
        .agg(_min_agg("sensor_type_id")),
        "city_key": cities.groupBy(_city_key("city_name", "country_code")).agg(
            _min_agg("city_id")
        ),
    }
    join_keys = {
        "type_key": normalize_code("sensor_type"),
        "city_key": _city_key("city.name", "city.country"),
    }
    documents = documents.withColumns(join_keys)
    for join_key, lookup in lookups.items():
        documents = skew_join(
            documents, lookup.toDF(join_key, lookup.columns[1]), join_key, "left"
        )
    return documents


def _resolve_registrations(documents: DataFrame, as_of: datetime) -> DataFrame:
    longitude, latitude = (get("geo_location.coordinates", axis) for axis in (0, 1))
    coordinates = {
        name: when(
            has_valid_coordinates(longitude, latitude),
            degrees.try_cast(SENSOR.types[name]),
        )
        for name, degrees in {"longitude": longitude, "latitude": latitude}.items()
    }
    existing = updated = col("known")
    for name, new_value in {**coordinates, "is_active": col("is_active")}.items():
        updated = updated.withField(name, coalesce(new_value, existing[name]))
    insert_values = {
        **{
            name: col(name)
            for name in ("sensor_code", "sensor_type_id", "city_id", "installed_at")
        },
        **coordinates,
        "sensor_id": lit(None).cast("bigint"),
        "location_desc": substring("description", 1, MAX_LOCATION_LENGTH),
        "is_active": coalesce("is_active", lit(True)),
        "created_at": timestamp_lit(as_of),
        "updated_at": timestamp_lit(as_of),
    }
    outcome = (
        when(
            existing.isNotNull(),
            when(updated == existing, "unchanged").otherwise("updated"),
        )
        .when(expr("sensor_type_id IS NOT NULL AND city_id IS NOT NULL"), "added")
        .otherwise("unresolved")
    )
    sensor = (
        when(
            col("outcome") == "added",
            struct(*[insert_values[name].alias(name) for name in SENSOR.types]),
        )
        .when(
            col("outcome") == "updated",
            updated.withField("updated_at", timestamp_lit(as_of)),
        )
        .otherwise(existing)
    )
    return documents.withColumn("outcome", outcome).select(
        "registry_id", "outcome", inline_outer(array(sensor))
    )


def _city_key(city_col: str, country_col: str) -> Column:
    return array(normalize_code(city_col), normalize_code(country_col))


def _min_agg(col_name: str) -> Column:
    return F.min(col_name).alias(col_name)
