"""Tests for appends, retention, archiving, deduplication and constraint checks."""

from decimal import Decimal

from streetgauge import examples
from streetgauge.jobs import upkeep
from streetgauge.operators.upkeep import append_rows
from streetgauge.sources.schemas import EVENT, READING, SENSOR, UNUSABLE_EVENT
from tests.support import utc_timestamp, outage_at, collect_records, values


def make_event(time: str, value=1.0, code="S1", **fields) -> dict:
    return {
        "event_at": utc_timestamp(time),
        "event_value": value,
        "metadata": {"sensor_code": code},
        **fields,
    }


def test_appended_rows_get_ids_and_defaults(spark, export, warehouse_on):
    table = warehouse_on(export()).table(SENSOR)
    append_rows(
        table,
        spark.sql("SELECT 'NEW' AS sensor_code, 1 AS sensor_type_id, 1 AS city_id"),
        utc_timestamp("08:00"),
    )
    appended_df = table.read().filter("sensor_id > 1")
    assert values(
        appended_df, "sensor_code", "is_active", "created_at", "installed_at"
    ) == [("NEW", True, utc_timestamp("08:00"), None)]


def test_expiry_applies_cutoff_within_partition_and_recovers_from_failure(
    spark, export, warehouse_on
):
    times = [
        "2023-12-30",
        "2024-01-01 05:59:59.999999",
        "2024-01-01 06:00",
        "2024-02-05",
    ]
    warehouse = warehouse_on()
    source_df = warehouse_on(
        export(
            sensor_events=[make_event(time, raw=[("ozone", None)]) for time in times]
        )
    ).read(EVENT)
    warehouse.table(EVENT).append(source_df)
    with outage_at(EVENT.name):
        examples.expire_events(spark, warehouse.root)

    def run_expiry():
        return values(
            examples.expire_events(spark, warehouse.root),
            "expired_count",
            "kept_count",
            by="event_date",
        )

    assert run_expiry() == [(1, 0), (1, 1), (0, 1)]
    assert run_expiry() == [(0, 1), (0, 1)]
    assert collect_records(
        warehouse.read(EVENT).orderBy("event_id")
    ) == collect_records(source_df.filter("event_id > 2").orderBy("event_id"))


def test_archiving_writes_before_deleting_and_creates_no_duplicates(
    spark, export, warehouse_on
):
    events = [
        make_event("2023-12-30 01:00", 2.00005, event_id=1),
        make_event("2023-12-30 01:00", 2.00005, event_id=1),
        make_event("2023-12-30 02:00"),
        make_event("2023-12-30 03:00", float("nan")),
        make_event("2023-12-30 03:00", code="NOBODY"),
        make_event("2024-01-20"),
    ]
    warehouse = warehouse_on(
        export(
            sensor_events=events,
            sensor_reading=[{"reading_at": utc_timestamp("2023-12-30 02:00")}],
        )
    )
    for spec in (READING, EVENT):
        with outage_at(spec.name):
            examples.archive_cold_events(spark, warehouse.root)
        assert warehouse.read(EVENT).count() == len(events)
    examples.archive_cold_events(spark, warehouse.root)

    assert values(
        warehouse.read(READING), "reading_value", "is_anomaly", by="reading_id"
    ) == [
        (1, False),
        (Decimal("2.0001"), False),
    ]
    assert values(warehouse.read(UNUSABLE_EVENT), "reason", by="event_id") == [
        "no_value",
        "unknown_sensor",
    ]
    assert values(warehouse.read(EVENT), "event_id") == [6]


def test_deduplication_preserves_whole_rows_and_is_idempotent(
    spark, export, warehouse_on
):
    readings = [
        {"raw_payload": "first"},
        {"raw_payload": "copy", "is_anomaly": True},
        {"reading_value": 2},
        {"sensor_id": 2},
    ]
    warehouse = warehouse_on(export(sensor_reading=readings))

    def run_deduplication():
        return values(
            upkeep.compact_readings(spark, warehouse.root),
            "reading_id",
            "copy_count",
            "has_conflict",
            by="reading_id",
        )

    assert run_deduplication() == [(1, 2, True), (3, 1, True), (4, 1, False)]
    assert run_deduplication() == [(1, 1, True), (3, 1, True), (4, 1, False)]
    assert values(warehouse.read(READING), "raw_payload", by="reading_id") == [
        "first",
        None,
        None,
    ]


def test_constraint_check_reports_key_and_null_violations(spark, export):
    readings = (
        [{"reading_id": 1}] * 3
        + [{"reading_id": None, "sensor_id": None}] * 2
        + [{"sensor_id": 9}]
    )
    report_df = upkeep.check_constraints(
        spark, export(sensor_reading=readings, sensor=[{}, {"sensor_code": "s1 "}])
    )
    assert sorted(values(report_df.filter("violations > 0"), *report_df.columns)) == [
        ("sensor", "unique", "sensor_code", 1),
        ("sensor_reading", "foreign_key", "sensor_id", 1),
        ("sensor_reading", "not_null", "*", 2),
        ("sensor_reading", "primary_key", "reading_id", 2),
    ]
