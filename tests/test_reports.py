"""Example-based tests for report results, ordering guarantees and output files."""

import json
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import from_json

from streetgauge import examples
from streetgauge.examples import REPORT_TIME
from streetgauge.jobs import dashboard, reports
from streetgauge.jobs.common import read_fleet
from streetgauge.operators import readings
from streetgauge.sources.exports import SUMMARY_FILE, camel_case
from streetgauge.sources.schemas import READING
from streetgauge.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    utc_timestamp,
    make_df,
    read_json_lines,
    make_hourly_readings,
    values,
)


def test_status_precedence_and_stale_boundary(spark, export):
    latest_readings = [
        {
            "sensor_id": 2,
            "reading_at": utc_timestamp("23:44:59.999999"),
            "is_anomaly": True,
        },
        {"sensor_id": 3, "reading_at": utc_timestamp("23:45"), "is_anomaly": True},
        {"sensor_id": 4, "reading_at": utc_timestamp("23:45")},
        {"sensor_id": 5, "reading_at": utc_timestamp("23:45"), "is_anomaly": True},
        {"sensor_id": 5, "reading_at": utc_timestamp("23:45")},
    ]
    alerts = [
        {"sensor_id": 1},
        {"sensor_id": 3},
        {"sensor_id": 4},
        {"sensor_id": 5, "is_resolved": True},
    ]
    examples.sensor_status(
        spark, export(sensor=[{}] * 5, sensor_reading=latest_readings, alert=alerts)
    )
    board = spark.sql("SELECT * FROM sensor_status")
    assert values(board, "sensor_status", by="sensor_id") == [
        "OFFLINE",
        "STALE",
        "ANOMALY",
        "ALERT",
        "HEALTHY",
    ]


def test_health_scores_are_clamped_at_zero_and_exclude_old_alerts(spark, export):
    data_dir = export(
        city=[{}] * 4,
        sensor=[{"sensor_type_id": type_id} for type_id in (1, 2, 3)]
        + [{"city_id": 2}, {"city_id": 3}],
        sensor_reading=[
            {"sensor_id": sensor, "is_anomaly": True} for sensor in (1, 1, 2, 3)
        ],
        alert=[
            {},
            *[{"sensor_id": 4}] * 11,
            {"sensor_id": 5, "alert_raised_at": utc_timestamp("2024-01-29 23:00")},
        ],
    )
    scores = values(
        examples.city_health_scorecard(spark, data_dir),
        "health_score",
        "health_rank",
        by="city_id",
    )
    assert scores == [(75, 2), (0, 3), (100, 1), (100, 1)]


def test_row_based_trend_skips_gaps_and_time_based_trend_interpolates(spark, export):
    data_dir = export(
        sensor_reading=make_hourly_readings(10) + make_hourly_readings(30, start_hour=5)
    )
    row_based_trend = values(
        dashboard.hourly_trend(spark, data_dir),
        "hoh_delta",
        "rolling_24h_avg",
        by="hour_bucket",
    )
    assert row_based_trend == [(None, 10), (20, 20)]
    assert values(
        examples.hourly_trend_by_clock(spark, data_dir), "filled_avg", by="hour_bucket"
    ) == [10, 15, 20, 25, 30]


def test_resolution_time_counts_minute_boundaries(spark, export):
    intervals = [
        ("10:00:59", "10:31:00"),
        ("10:00", "10:30:59"),
        ("10:00", "12:00"),
        ("10:00", "12:01"),
        ("10:00", None),
    ]
    alerts = [
        {
            "alert_raised_at": utc_timestamp(start),
            "alert_resolved_at": end and utc_timestamp(end),
            "is_resolved": True,
        }
        for start, end in intervals
    ]
    assert values(
        dashboard.alert_response(spark, export(alert=alerts)),
        "resolution_minutes",
        "sla_status",
        by="alert_id",
    ) == [
        (31, "SLA_BREACHED_MINOR"),
        (30, "SLA_MET"),
        (120, "SLA_BREACHED_MINOR"),
        (121, "SLA_BREACHED_MAJOR"),
        (None, "SLA_BREACHED_MAJOR"),
    ]


def test_top_anomalous_sensors_includes_ties(spark, export):
    anomaly_counts = dict(enumerate([10, 10, 4, 2, 1], 1))
    rows = [
        {"sensor_id": sensor, "is_anomaly": n < count}
        for sensor, count in anomaly_counts.items()
        for n in range(20)
    ]
    top_sensors = examples.top_anomalous_sensors(
        spark, export(sensor=[{}] * 5, sensor_reading=rows)
    )
    assert values(top_sensors, "anomaly_rate_pct", "city_rank") == [
        (50, 1),
        (50, 1),
        (20, 2),
        (10, 3),
    ]


def test_z_scores_and_trends(spark, export):
    context = examples.reading_context(
        spark, export(sensor_reading=make_hourly_readings(10, 12, 14))
    )
    assert values(context, "z_score", "trend_direction", by="reading_id") == [
        (0, "STABLE"),
        (0.707, "RISING"),
        (1, "RISING"),
    ]


def test_hierarchy_is_sorted_by_path_and_excludes_inactive_sensors(spark, export):
    tree = reports.sensor_hierarchy(
        spark, export(sensor=[{"sensor_type_id": 3}, {"is_active": False}])
    )
    assert values(tree, "tree_node") == [
        "Aland",
        "  Alby",
        "    AIR_QUALITY",
        "    NOISE",
        "      S1",
    ]


@pytest.mark.parametrize("largest_offset", [readings.LARGEST_OFFSET, 0])
def test_pagination_has_no_gaps_or_overlaps(spark, export, monkeypatch, largest_offset):
    monkeypatch.setattr(readings, "LARGEST_OFFSET", largest_offset)
    rows = [
        {"reading_at": utc_timestamp(f"0{i % 3}:0{i % 2}"), "is_anomaly": i % 7 > 0}
        for i in range(28)
    ]
    warehouse = Warehouse.open(spark, export(sensor_reading=rows))
    matches = sorted(
        (
            (row["reading_at"], reading_id)
            for reading_id, row in enumerate(rows, 1)
            if row["is_anomaly"]
        ),
        reverse=True,
    )
    for page_number in range(1, 5):
        page = readings.readings_page(
            warehouse.read(READING),
            read_fleet(warehouse),
            anomalies_only=True,
            page=page_number,
            size=10,
        )
        assert (
            values(page.rows, "reading_at", "reading_id")
            == matches[10 * (page_number - 1) : 10 * page_number]
        )
        assert page.total_count == 24


@pytest.mark.parametrize(
    ("asked", "served"), [((0, 0), (1, 10)), ((3, 5000), (3, 1000))]
)
def test_clamps_out_of_range_page_parameters(spark, export, asked, served):
    warehouse = Warehouse.open(spark, export())
    page = readings.readings_page(
        warehouse.read(READING), read_fleet(warehouse), page=asked[0], size=asked[1]
    )
    assert (page.number, page.size) == served


def test_status_lookup_writes_sorted_camel_case_json_with_nulls(
    spark, export, tmp_path
):
    data_dir = export(
        city=[{"city_name": "Zed"}, {"city_name": "Ayr"}],
        sensor=[
            {"sensor_code": "B"},
            {"sensor_code": "A"},
            {"sensor_code": "C", "city_id": 2},
            {},
        ],
        sensor_reading=[
            {"sensor_id": 4, "reading_at": utc_timestamp("12:00:00.000001")}
        ],
    )
    result = dashboard.sensor_status_lookup(
        spark,
        data_dir,
        statuses=["Offline", "stale"],
        output=str(tmp_path / "out"),
        as_of=REPORT_TIME,
    )
    offline, [stale] = read_json_lines(tmp_path / "out/offline"), read_json_lines(
        tmp_path / "out/stale"
    )
    assert [record["sensorCode"] for record in offline] == ["C", "A", "B"]
    assert (offline[0]["latestValue"], offline[0]["isAnomaly"]) == (None, False)
    assert stale["lastReadingAt"] == "2024-01-30T12:00:00.000001Z"
    assert json.loads(Path(tmp_path, "out/offline", SUMMARY_FILE).read_text()) == {
        "count": 3
    }
    assert [json.loads(line) for line in values(result, "json_line")] == [
        *offline,
        stale,
    ]
    assert values(
        dashboard.sensor_status_lookup(spark, data_dir, city_id=2), "sensor_code"
    ) == ["C"]


def test_city_documents_nest_latest_readings_and_omit_null_fields(
    spark, export, tmp_path
):
    data_dir = export(
        city=[{"city_name": 'L\'Île "B"'}, {}],
        sensor=[{"sensor_id": 2}, {"sensor_id": 1}, {"city_id": 2, "is_active": False}],
        sensor_reading=[
            {
                "reading_value": "87654321098765.4321",
                "reading_at": utc_timestamp("12:00:00.000001"),
            }
        ],
    )
    dashboard.city_sensors_json(spark, data_dir, output=str(tmp_path / "out"))
    latest_reading = {
        "ReadingValue": Decimal("87654321098765.4321"),
        "ReadingAt": "2024-01-30T12:00:00.000001Z",
        "IsAnomaly": False,
    }
    assert sorted(
        read_json_lines(tmp_path / "out"), key=lambda document: document["CityID"]
    ) == [
        {
            "CityID": 1,
            "CityName": 'L\'Île "B"',
            "Sensors": [
                {
                    "SensorID": 1,
                    "SensorCode": "S1",
                    "SensorType": "AIR_QUALITY",
                    "LatestReading": latest_reading,
                },
                {"SensorID": 2, "SensorCode": "S2", "SensorType": "AIR_QUALITY"},
            ],
        },
        {"CityID": 2, "CityName": "Alby"},
    ]


def test_sensor_performance_returns_latest_rows_first_regardless_of_age(
    spark, export, tmp_path
):
    data_dir = export(
        sensor_reading=[
            {"reading_at": utc_timestamp(day)}
            for day in ("2024-01-02", "2024-01-30", "2024-01-09")
        ]
    )
    dashboard.sensor_performance(spark, data_dir, limit=2, output=str(tmp_path / "out"))
    assert [
        record["hourBucket"][:10] for record in read_json_lines(tmp_path / "out")
    ] == ["2024-01-30", "2024-01-09"]


def test_snapshot_trend_reads_from_stored_table(spark, export, warehouse_on, tmp_path):
    warehouse = warehouse_on(
        export(
            sensor_reading=[
                {"reading_at": utc_timestamp("2024-01-29")},
                *make_hourly_readings(10, 14),
            ]
        )
    )
    examples.city_snapshot_trend(spark, warehouse.root)
    warehouse.table(READING).append(
        make_df(spark, READING, make_hourly_readings(99, 99, 99))
    )
    dashboard.city_snapshot_trend(
        spark, warehouse.root, output=str(tmp_path / "out"), as_of=REPORT_TIME
    )
    assert [
        (record["avgValue"], record["hohChange"])
        for record in read_json_lines(tmp_path / "out")
    ] == [(14, 4), (10, None)]


def test_republishing_dashboard_overwrites_tables(spark, export, warehouse_on):
    warehouse = warehouse_on(export(sensor_reading=[{}], alert=[{}]))
    assert values(
        examples.city_dashboard(spark, warehouse.root), "stale_sensors", "alerts_open"
    ) == [(1, 1)]
    assert values(
        dashboard.city_dashboard(spark, warehouse.root, as_of=utc_timestamp("12:00")),
        "alert_sensors",
    ) == [1]
    for name in (
        "sensor_status",
        "hourly_trend",
        "city_health_scorecard",
        "alert_response",
    ):
        assert values(warehouse.published(name), "as_of") == [utc_timestamp("12:00")]


def test_json_export_round_trips(spark, awkward_export):
    view = dashboard.alert_response(spark, awkward_export)
    schema = view.toDF(*map(camel_case, view.columns)).schema
    parsed = dashboard.export_json(spark, awkward_export).select(
        from_json("json_line", schema).alias("record")
    )
    assert_same_rows(parsed.select("record.*").toDF(*view.columns), view.toArrow())


def test_export_fails_if_output_exists(spark, export, tmp_path):
    data_dir = export(alert=[{}])
    output = str(tmp_path / "out")
    [line] = values(dashboard.export_json(spark, data_dir, output=output), "json_line")
    assert (
        json.loads(line).items()
        >= {"alertId": 1, "slaStatus": "OPEN", "alertResolvedAt": None}.items()
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        dashboard.export_json(spark, data_dir, output=output)


@pytest.mark.parametrize(
    "job",
    [examples.traffic_heatmap, examples.city_type_rollup, examples.reading_context],
)
def test_pushes_down_time_filters_and_prunes_payload_column(
    spark, awkward_export, capsys, job
):
    job(spark, awkward_export).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(reading_at" in plan
    assert not any(
        keyword in plan
        for keyword in ("raw_payload", "CartesianProduct", "NestedLoop", "Python")
    )
