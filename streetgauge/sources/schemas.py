"""Explicit table schemas and storage settings. Schemas are never inferred."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Layout:
    """A table's name, schema and storage settings.

    ``columns`` has one ``name type`` entry per column. Rows are partitioned by the UTC date of ``day_column``,
    if set. ``id_column`` is the surrogate key that the table generates, and ``key`` is the upsert key.
    ``filed_on_arrival`` marks a table partitioned by arrival time, whose batches span few days and are written
    without a shuffle. Otherwise each file is sorted by ``sorted_by``, so filters on those columns skip most data.
    """

    name: str
    columns: tuple[str, ...] = ()
    day_column: str | None = None
    id_column: str | None = None
    key: tuple[str, ...] = ()
    filed_on_arrival: bool = False
    sorted_by: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(self.columns)

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split(" ", 1) for column in self.columns)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns in schema order and cast them to their declared types."""
        return df.selectExpr(
            *[
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in self.types.items()
            ]
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        null_columns = ", ".join(
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in self.types.items()
        )
        return spark.sql(f"SELECT {null_columns} WHERE false")


COUNTRY = Layout(
    "country", ("country_id bigint", "country_code string", "country_name string")
)

CITY = Layout(
    "city",
    (
        "city_id bigint",
        "city_name string",
        "country_id bigint",
        "latitude decimal(9,6)",
        "longitude decimal(9,6)",
        "population bigint",
        "created_at timestamp",
    ),
)

SENSOR_TYPE = Layout(
    "sensor_type",
    (
        "sensor_type_id bigint",
        "type_code string",
        "type_description string",
        "unit string",
    ),
)

ALERT_TYPE = Layout(
    "alert_type",
    ("alert_type_id bigint", "type_name string", "severity int", "description string"),
)

SENSOR = Layout(
    "sensor",
    (
        "sensor_id bigint",
        "sensor_code string",
        "sensor_type_id bigint",
        "city_id bigint",
        "location_desc string",
        "latitude decimal(9,6)",
        "longitude decimal(9,6)",
        "is_active boolean",
        "installed_at timestamp",
        "created_at timestamp",
        "updated_at timestamp",
    ),
    id_column="sensor_id",
)

# Each sensor's last reading time. Ingest appends here instead of rewriting the sensor table; see ``Warehouse.read``.
SENSOR_TOUCH = Layout(
    "sensor_touch", ("sensor_id bigint", "touched_at timestamp"), key=("sensor_id",)
)

READING = Layout(
    "sensor_reading",
    (
        "reading_id bigint",
        "sensor_id bigint",
        "reading_value decimal(18,4)",
        "reading_at timestamp",
        "raw_payload string",
        "is_anomaly boolean",
    ),
    day_column="reading_at",
    id_column="reading_id",
    sorted_by=("sensor_id", "reading_at"),
)

ALERT = Layout(
    "alert",
    (
        "alert_id bigint",
        "sensor_id bigint",
        "alert_type_id bigint",
        "trigger_value decimal(18,4)",
        "threshold_value decimal(18,4)",
        "alert_raised_at timestamp",
        "alert_resolved_at timestamp",
        "is_resolved boolean",
        "notes string",
    ),
    day_column="alert_raised_at",
    id_column="alert_id",
    key=("alert_id",),
)

REGISTRY = Layout(
    "sensor_registry",
    (
        "registry_id bigint",
        "sensor_code string",
        "sensor_type string",
        "description string",
        "city struct<code:string,name:string,country:string>",
        "geo_location struct<type:string,coordinates:array<double>>",
        "unit string",
        "thresholds struct<warning:double,critical:double>",
        "is_active boolean",
        "installed_at timestamp",
        "tags array<string>",
    ),
)

EVENT = Layout(
    "sensor_events",
    (
        "event_id bigint",
        "event_at timestamp",
        "metadata struct<sensor_code:string,city:string,type:string>",
        "event_value double",
        "is_anomaly boolean",
        "raw map<string,double>",
    ),
    day_column="event_at",
)

QUEUE_MESSAGE = Layout(
    "queue_messages",
    ("message_id bigint", "enqueued_at timestamp", "body string"),
    day_column="enqueued_at",
)

BULK_PAYLOAD = Layout(
    "bulk_payloads",
    ("payload_id bigint", "received_at timestamp", "body string"),
    day_column="received_at",
)

RESOLVE_REQUEST = Layout(
    "resolve_requests",
    ("request_id bigint", "alert_id bigint", "requested_at timestamp", "notes string"),
)

# Source tables exported from external systems. All other tables are written by the jobs.
EXPORTED_TABLES = (
    COUNTRY,
    CITY,
    SENSOR_TYPE,
    ALERT_TYPE,
    SENSOR,
    READING,
    ALERT,
    REGISTRY,
    EVENT,
    QUEUE_MESSAGE,
    BULK_PAYLOAD,
    RESOLVE_REQUEST,
)

BRONZE_MESSAGE = Layout(
    "bronze_messages",
    QUEUE_MESSAGE.columns,
    day_column="enqueued_at",
    filed_on_arrival=True,
)

BRONZE_PAYLOAD = Layout(
    "bronze_payloads",
    BULK_PAYLOAD.columns,
    day_column="received_at",
    filed_on_arrival=True,
)

# The source of an ingested record: a queue message, or one element of a gateway payload.
_LINEAGE_COLUMNS = (
    "source string",
    "source_id bigint",
    "element_index int",
    "arrived_at timestamp",
)

INGEST_LOG = Layout(
    "ingest_log",
    (
        *_LINEAGE_COLUMNS,
        "outcome string",
        "reason string",
        "sensor_code string",
        "raw_payload string",
        "reading_id bigint",
        "sensor_id bigint",
        "reading_value decimal(18,4)",
        "reading_at timestamp",
        "is_anomaly boolean",
        "threshold_value decimal(20,4)",
        "alert_type_id bigint",
        "is_retry boolean",
    ),
    day_column="arrived_at",
    filed_on_arrival=True,
)

DEAD_LETTER = Layout(
    "dead_letter",
    (
        *_LINEAGE_COLUMNS,
        "reason string",
        "sensor_code string",
        "raw_payload string",
        "reading_value decimal(18,4)",
        "reading_at timestamp",
    ),
    day_column="arrived_at",
)

REJECTED_DOCUMENT = Layout(
    "refused_documents", ("collection string", "reason string", "document string")
)

REJECTED_REGISTRATION = Layout(
    "refused_registrations", (*REGISTRY.columns, "reason string")
)

REJECTED_REQUEST = Layout(
    "rejected_requests", (*RESOLVE_REQUEST.columns, "reason string")
)

UNUSABLE_EVENT = Layout("unusable_events", (*EVENT.columns, "reason string"))

READING_MARK = Layout(
    "reading_marks", ("reading_id bigint", "copy_count bigint", "has_conflict boolean")
)

# value_sum lets a stream update an hour incrementally without rescanning its earlier readings.
SNAPSHOT = Layout(
    "analytics_snapshot",
    (
        "snapshot_id bigint",
        "city_id bigint",
        "sensor_type_id bigint",
        "snapshot_hour timestamp",
        "avg_value decimal(18,4)",
        "min_value decimal(18,4)",
        "max_value decimal(18,4)",
        "reading_count bigint",
        "alert_count bigint",
        "computed_at timestamp",
        "value_sum decimal(28,4)",
    ),
    day_column="snapshot_hour",
    id_column="snapshot_id",
    key=("city_id", "sensor_type_id", "snapshot_hour"),
)

DAILY_SUMMARY = Layout(
    "city_daily_summary",
    (
        "summary_id bigint",
        "city_id bigint",
        "summary_date date",
        "sensor_type_id bigint",
        "avg_value decimal(18,4)",
        "min_value decimal(18,4)",
        "max_value decimal(18,4)",
        "total_readings bigint",
        "total_anomalies bigint",
        "health_score int",
        "computed_at timestamp",
    ),
    day_column="summary_date",
    id_column="summary_id",
    key=("city_id", "summary_date", "sensor_type_id"),
)
