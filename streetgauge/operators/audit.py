"""Data quality checks for stored tables and the message queue."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)

from streetgauge.functions.clock import SECOND, floor_div, hour_start, micros
from streetgauge.functions.text import normalize_code
from streetgauge.operators.fleet import build_sensor_code_lookup
from streetgauge.plans.running import exact_percentile
from streetgauge.plans.staging import materialize
from streetgauge.sources import schemas
from streetgauge.sources.messages import parse_messages
from streetgauge.sources.schemas import Layout

LATE_AFTER_SECONDS = 900


@dataclass(frozen=True)
class TableConstraints:
    """Integrity constraints for one table. The primary key is the table's first column."""

    layout: Layout
    nullable: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    references: Mapping[str, Layout] = field(default_factory=dict)
    ranges: Mapping[str, tuple[int, int]] = field(default_factory=dict)

    @property
    def primary_key(self) -> str:
        return next(iter(self.layout.types))

    def has_forbidden_null(self) -> Column:
        return _any_null(
            name for name in self.layout.types if name not in self.nullable
        )

    def compared(self, columns: Iterable[str]) -> list[Column]:
        """Return the column expressions used for uniqueness checks, with string columns normalized."""
        return [
            normalize_code(name) if self.layout.types[name] == "string" else col(name)
            for name in columns
        ]


CONSTRAINTS = (
    TableConstraints(schemas.COUNTRY, unique=("country_code",)),
    TableConstraints(
        schemas.CITY,
        nullable=("population",),
        unique=("city_name", "country_id"),
        references={"country_id": schemas.COUNTRY},
    ),
    TableConstraints(schemas.SENSOR_TYPE, unique=("type_code",)),
    TableConstraints(
        schemas.ALERT_TYPE, nullable=("description",), ranges={"severity": (1, 5)}
    ),
    TableConstraints(
        schemas.SENSOR,
        nullable=("location_desc", "latitude", "longitude", "installed_at"),
        unique=("sensor_code",),
        references={"city_id": schemas.CITY, "sensor_type_id": schemas.SENSOR_TYPE},
    ),
    TableConstraints(
        schemas.READING,
        nullable=("raw_payload",),
        references={"sensor_id": schemas.SENSOR},
    ),
    TableConstraints(
        schemas.ALERT,
        nullable=("alert_resolved_at", "notes"),
        references={"sensor_id": schemas.SENSOR, "alert_type_id": schemas.ALERT_TYPE},
    ),
)


def check_constraints(tables: Mapping[Layout, DataFrame]) -> DataFrame:
    """Count the rows that violate each constraint in ``CONSTRAINTS``. Parquet enforces none of them."""
    results = []
    for constraints in CONSTRAINTS:
        df = tables[constraints.layout]
        results.append(
            _count_violations(
                constraints.layout, df, _build_single_table_checks(constraints)
            )
        )
        for column, parent in constraints.references.items():
            orphans = (
                df.groupBy(column)
                .agg(count(column).alias("rows"))
                .join(tables[parent], column, "left_anti")
            )
            results.append(
                _count_violations(
                    constraints.layout,
                    orphans,
                    {("foreign_key", column): F.sum("rows")},
                )
            )
    return reduce(DataFrame.union, results)


def classify_dead_letters(
    messages: DataFrame, sensors: DataFrame, registry: DataFrame
) -> DataFrame:
    """Summarize the messages that ingestion would dead-letter, by reason and sensor code.

    The reason indicates what to do before a replay: repair the device (``malformed``), reactivate it
    (``inactive``), add it to the sensor table (``registry_only``) or identify it (``unknown``).
    """
    per_code = (
        parse_messages(messages)
        .filter(col("outcome") != "dropped")
        .groupBy(normalize_code("sensor_code").alias("code_key"))
        .agg(
            count("*").alias("delivery_count"),
            count_distinct("message_id").alias("message_count"),
            F.min("enqueued_at").alias("first_at"),
            F.max("enqueued_at").alias("last_at"),
        )
    )
    registered_codes = registry.select(
        normalize_code("sensor_code").alias("code_key"), lit(True).alias("registered")
    )
    reason = (
        when(col("code_key").isNull(), "malformed")
        .when(col("sensor_id").isNotNull(), "inactive")
        .when(col("registered"), "registry_only")
        .otherwise("unknown")
    )
    return (
        per_code.join(build_sensor_code_lookup(sensors), "code_key", "left")
        .filter("active_sensor_id IS NULL")
        .join(registered_codes.distinct(), "code_key", "left")
        .select(
            reason.alias("reason"),
            col("code_key").alias("sensor_code"),
            *per_code.columns[1:],
        )
    )


def compute_ingest_quality(messages: DataFrame) -> DataFrame:
    """Compute metrics per arrival hour on redeliveries, unusable messages and device-to-queue lag."""
    lag_seconds = floor_div(
        unix_micros("enqueued_at") - unix_micros("device_at"), micros(SECOND)
    )
    counts = materialize(
        parse_messages(messages)
        .groupBy(
            hour_start("enqueued_at").alias("arrival_hour"),
            "outcome",
            lag_seconds.alias("lag"),
        )
        .agg(
            count("*").alias("deliveries"),
            count_distinct("message_id").alias("messages"),
        )
    )

    def count_messages_if(condition: Column) -> Column:
        return F.sum(when(condition, col("messages")).otherwise(0))

    metrics = {
        "delivery_count": F.sum("deliveries"),
        "message_count": F.sum("messages"),
        **{
            f"{name}_count": count_messages_if(col("outcome") == name)
            for name in ("ok", "dropped", "malformed")
        },
        "late_count": count_messages_if(col("lag") > LATE_AFTER_SECONDS),
    }
    p95_lag = exact_percentile(
        counts.filter("lag IS NOT NULL"), ["arrival_hour"], "lag", "messages", 95
    )
    return (
        counts.groupBy("arrival_hour")
        .agg(
            *[metric.alias(name) for name, metric in metrics.items()],
            F.max("lag").alias("max_lag_seconds"),
        )
        .join(p95_lag, "arrival_hour", "left")
        .select(
            "arrival_hour",
            *metrics,
            col("lag").alias("p95_lag_seconds"),
            "max_lag_seconds",
        )
    )


def _build_single_table_checks(
    constraints: TableConstraints,
) -> dict[tuple[str, str], Column]:
    """Build aggregate expressions that count violations of single-table constraints in one scan."""

    def count_duplicates(columns: Iterable[str]) -> Column:
        return count_if(~_any_null(columns)) - count_distinct(
            *constraints.compared(columns)
        )

    checks = {
        ("primary_key", constraints.primary_key): count_duplicates(
            [constraints.primary_key]
        ),
        ("not_null", "*"): count_if(constraints.has_forbidden_null()),
    }
    if constraints.unique:
        checks["unique", constraints.unique[0]] = count_duplicates(constraints.unique)
    for column, (low, high) in constraints.ranges.items():
        checks["range", column] = count_if(~col(column).between(low, high))
    return checks


def _any_null(columns: Iterable[str]) -> Column:
    return expr(" OR ".join(f"{name} IS NULL" for name in columns))


def _count_violations(
    spec: Layout, df: DataFrame, checks: Mapping[tuple[str, str], Column]
) -> DataFrame:
    results = [
        struct(
            lit(spec.name).alias("table_name"),
            lit(kind).alias("rule_kind"),
            lit(column).alias("column_name"),
            coalesce(violation_count, lit(0)).alias("violations"),
        )
        for (kind, column), violation_count in checks.items()
    ]
    return df.agg(array(*results).alias("findings")).select(inline("findings"))
