"""Tests for warehouse loading, sensor registration and view refresh. All devices are fictional."""

from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pytest

from streetgauge import examples
from streetgauge.examples import INGEST_TIME, REPORT_TIME
from streetgauge.jobs import dashboard, ingest, upkeep
from streetgauge.jobs.sql import load_statement
from streetgauge.operators.loading import get_quarantine_spec
from streetgauge.sources.schemas import (
    DEAD_LETTER,
    READING,
    REJECTED_REGISTRATION,
    SENSOR,
    SENSOR_TOUCH,
    SNAPSHOT,
)
from streetgauge.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    utc_timestamp,
    make_df,
    make_message,
    outage_at,
    collect_records,
    rows_moved,
    run_sql,
    values,
)


def make_registry_document(code, longitude=None, latitude=None, **fields) -> dict:
    defaults = {"sensor_type": "noise ", "city": {"name": "ALBY", "country": "aa"}}
    return {
        "sensor_code": code,
        **defaults,
        "geo_location": {"coordinates": [longitude, latitude]},
        **fields,
    }


def test_load_cascades_rejections_and_resumes_after_failure(spark, export, tmp_path):
    export_dir = export(
        country=[{}, {"country_code": "aa "}],
        city=[{"country_id": 2}, {}, {"city_name": "ALBY"}],
        alert_type=[{}, {"severity": 6}],
        sensor=[{"sensor_code": "X"}, {"city_id": 2, "sensor_code": "x"}],
        sensor_reading=[
            {},
            {"sensor_id": 2},
            {"sensor_id": 2},
            {"sensor_id": 9, "reading_value": None},
        ],
        alert=[{"sensor_id": 2}, {"sensor_id": 2, "alert_type_id": 2}],
    )
    target = str(tmp_path / "warehouse")
    with outage_at(READING.name):
        upkeep.load_warehouse(spark, export_dir, target=target)
    report_df = upkeep.load_warehouse(
        spark, export_dir, target=target, as_of=REPORT_TIME
    )
    outcomes = values(report_df, "table_name", "outcome", "id_sum")
    assert sorted(row for row in outcomes if row[1] != "loaded") == [
        ("alert", "orphan", 2),
        ("alert_type", "invalid", 2),
        ("city", "duplicate", 3),
        ("city", "orphan", 1),
        ("country", "duplicate", 2),
        ("sensor", "orphan", 1),
        ("sensor_reading", "invalid", 4),
        ("sensor_reading", "orphan", 1),
    ]
    warehouse = Warehouse.open(spark, target)
    assert values(warehouse.read(READING), "reading_id", by="reading_id") == [2, 3]
    assert values(
        warehouse.read(get_quarantine_spec(SENSOR)), "sensor_code", "reason"
    ) == [("X", "orphan")]
    assert values(warehouse.read(SNAPSHOT), "reading_count") == [2]
    assert set(values(upkeep.check_constraints(spark, target), "violations")) == {0}


def test_load_rejects_non_empty_warehouse(spark, export, warehouse_on):
    with pytest.raises(ValueError, match="already has rows"):
        upkeep.load_warehouse(spark, export(), target=warehouse_on(export()).root)


def test_registration_reports_each_outcome_and_is_idempotent(
    spark, export, warehouse_on
):
    registry = [
        make_registry_document(" "),
        make_registry_document("x" * 51),
        make_registry_document("S1", 5, 5),
        make_registry_document("s1 ", 181, 5),
        make_registry_document(
            "S2", 1.2345675, -90, is_active=True, description="ignored"
        ),
        make_registry_document("New", description="é" * 300),
        make_registry_document("Lost", sensor_type="RADAR"),
    ]
    warehouse = warehouse_on(
        export(sensor=[{}, {"is_active": False}, {}], sensor_registry=registry)
    )
    with outage_at(SENSOR.name):
        examples.register_sensors(spark, warehouse.root)
    result_df = examples.register_sensors(spark, warehouse.root)
    assert values(
        result_df,
        "outcome",
        "sensor_code",
        "longitude",
        "is_active",
        "updated_at",
        by="registry_id",
    ) == [
        ("bad_code", None, None, None, None),
        ("bad_code", None, None, None, None),
        ("superseded", None, None, None, None),
        ("unchanged", "S1", None, True, utc_timestamp("2023-01-01")),
        ("updated", "S2", Decimal("1.234568"), True, INGEST_TIME),
        ("added", "New", None, True, INGEST_TIME),
        ("unresolved", None, None, None, None),
    ]
    stored_sensors = collect_records(warehouse.read(SENSOR).orderBy("sensor_id"))
    assert [row["sensor_id"] for row in stored_sensors] == [
        1,
        2,
        3,
        *values(result_df.filter("outcome = 'added'"), "sensor_id"),
    ]
    assert (
        stored_sensors[3].items()
        >= {
            "sensor_type_id": 3,
            "location_desc": "é" * 255,
            "created_at": INGEST_TIME,
        }.items()
    )

    upkeep.register_sensors(spark, warehouse.root)
    assert (
        collect_records(warehouse.read(SENSOR).orderBy("sensor_id")) == stored_sensors
    )
    assert values(
        warehouse.read(REJECTED_REGISTRATION), "registry_id", by="registry_id"
    ) == [1, 2, 7]


def test_new_sensor_id_skips_ids_referenced_by_orphan_rows(spark, export):
    export_dir = export(
        sensor_registry=[make_registry_document("New")],
        sensor_reading=[{"sensor_id": 2}],
        alert=[{"sensor_id": 3}],
    )
    assert values(upkeep.register_sensors(spark, export_dir), "sensor_id")[0] > 3


def test_dead_letter_retry_succeeds_after_registering_first_sensor(
    spark, export, warehouse_on
):
    started_at = datetime.now(UTC)
    warehouse = warehouse_on(
        export(
            sensor=[],
            sensor_registry=[make_registry_document("S1")],
            queue_messages=[make_message(7)],
        )
    )
    assert ingest.ingest_readings(spark, warehouse.root).isEmpty()
    assert values(ingest.dead_letter_triage(spark, warehouse.root), "reason") == [
        "registry_only"
    ]
    [(outcome, registered_at)] = values(
        upkeep.register_sensors(spark, warehouse.root), "outcome", "updated_at"
    )
    assert outcome == "added" and started_at <= registered_at <= datetime.now(UTC)
    assert values(
        ingest.retry_dead_letters(spark, warehouse.root), "reading_value"
    ) == [7]
    assert warehouse.read(DEAD_LETTER).isEmpty()
    assert values(warehouse.read(SENSOR), "updated_at")[0] > registered_at
    assert not any(
        SENSOR_TOUCH.name in path
        for path in warehouse.read(SENSOR).drop("updated_at").inputFiles()
    )


def test_refresh_views_reflects_latest_data(spark, export, warehouse_on):
    warehouse = warehouse_on(export(alert=[{}, {}], resolve_requests=[{"alert_id": 1}]))
    for open_alerts in (2, 1):
        dashboard.refresh_views(spark, warehouse.root, as_of=REPORT_TIME)
        assert (
            spark.sql("SELECT * FROM alert_response WHERE sla_status = 'OPEN'").count()
            == open_alerts
        )
        assert values(spark.table("sensor_status"), "active_alerts") == [open_alerts]
        assert values(spark.table("city_health_scorecard"), "health_score") == [
            100 - 10 * open_alerts
        ]
        ingest.resolve_alerts(spark, warehouse.root)


@pytest.mark.parametrize("broadcast_bytes", ["10m", -1])
def test_live_views_scan_history_once_per_view(
    spark, export, configure, broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    history = [
        {"reading_at": utc_timestamp("2024-01-20") - timedelta(minutes=minute)}
        for minute in range(5000)
    ]
    export_dir = export(
        sensor_reading=history,
        queue_messages=[make_message(1, "12:30"), make_message(1, "23:59")],
        alert=[{}],
    )
    with rows_moved(spark) as metrics:
        assert_same_rows(
            examples.live_views(spark, export_dir),
            run_sql(export_dir, load_statement("live_views")),
        )
    # The status board and hourly trend each scan once across all three stages; ingest scans once for the max ID.
    assert metrics["read"] < 4 * len(history)


def test_incremental_view_refresh_matches_full_recompute(spark, export, warehouse_on):
    edge_cases = [
        {"sensor_id": None},
        {"reading_at": None},
        {"sensor_id": 2},
        {"reading_value": None, "is_anomaly": None},
    ]
    history = [
        {"reading_value": 3},
        {"reading_at": utc_timestamp("09:00"), "is_anomaly": True},
        {"sensor_id": 3},
        *edge_cases,
    ]
    new_readings = [
        {"reading_value": 8, "is_anomaly": True},
        {"sensor_id": 3, "reading_at": utc_timestamp("07:00")},
        *edge_cases,
        *edge_cases,
    ]
    warehouse = warehouse_on(
        export(sensor=[{}, {"city_id": None}, {}], sensor_reading=history)
    )
    previous_version = warehouse.table(READING)
    warehouse.table(READING).append(make_df(spark, READING, new_readings))
    for view in (dashboard.sensor_status, dashboard.hourly_trend):
        assert_same_rows(
            view(spark, warehouse.root, previous_version),
            view(spark, warehouse.root).toArrow(),
        )
