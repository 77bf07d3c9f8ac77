"""Boundary value tests with hand-calculated expected results. All message bodies are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from streetgauge import examples
from streetgauge.jobs import dashboard, detection, ingest, reports, spatial, upkeep
from tests.support import (
    utc_timestamp,
    make_message,
    read_json_lines,
    make_hourly_readings,
    values,
)

SENSORS = [{}, {"is_active": False}, {"sensor_code": "s1"}]
MESSAGES = [
    make_message(1, code="s1 "),
    make_message(1, code=" S1"),
    make_message(1, code="S2"),
    make_message(1, code=""),
    make_message("1"),
]


def test_validation_and_timestamp_update_ignore_only_case_and_trailing_spaces(
    spark, export
):
    export_dir = export(sensor=SENSORS, queue_messages=MESSAGES)
    assert values(
        ingest.validate_sensors(spark, export_dir),
        "outcome",
        "sensor_id",
        "reason",
        by="message_id",
    ) == [
        ("accepted", 1, None),
        ("rejected", None, "unknown_sensor"),
        ("rejected", None, "inactive_sensor"),
        ("dropped", None, None),
        ("malformed", None, "malformed"),
    ]
    timestamps = values(
        examples.touch_sensors(spark, export_dir), "updated_at", by="sensor_id"
    )
    assert timestamps == [
        utc_timestamp("2024-02-01"),
        utc_timestamp("2023-01-01"),
        utc_timestamp("2023-01-01"),
    ]


def test_dead_letter_classification_counts_redeliveries_and_prefers_inactive_to_registry_only(
    spark, export
):
    extra_messages = [
        {**MESSAGES[2], "message_id": 3},
        make_message(1, "13:00", "s2 "),
        make_message(1, code="r"),
    ]
    registry = [{"sensor_code": "S2"}, {"sensor_code": "R "}]
    result_df = ingest.dead_letter_triage(
        spark,
        export(
            sensor=SENSORS,
            sensor_registry=registry,
            queue_messages=MESSAGES + extra_messages,
        ),
    )
    assert values(
        result_df,
        "reason",
        "sensor_code",
        "delivery_count",
        "message_count",
        "last_at",
        by="reason",
    ) == [
        ("inactive", "S2", 3, 2, utc_timestamp("13:00")),
        ("malformed", None, 1, 1, utc_timestamp("12:00")),
        ("registry_only", "R", 1, 1, utc_timestamp("12:00")),
        ("unknown", " S1", 1, 1, utc_timestamp("12:00")),
    ]


def test_message_is_late_when_lag_reaches_901_seconds(spark, export):
    times = ["12:00:00.5"] * 17 + ["11:44:59.5", "11:44:59", "11:00:00"]
    messages = [make_message(1, timestamp=f"2024-01-30T{time}Z") for time in times]
    export_dir = export(
        queue_messages=[
            *messages,
            {**messages[0], "message_id": 1},
            make_message(1),
            {"body": "null"},
            {},
        ]
    )
    report_df = ingest.ingest_quality_report(spark, export_dir)
    assert values(report_df, *report_df.columns) == [
        (utc_timestamp("12:00"), 24, 23, 21, 1, 1, 2, 901, 3600)
    ]


def test_reconciliation_requires_exact_match_with_latest_document(spark, export):
    matching_fields = {
        "sensor_type": "AIR_QUALITY",
        "city": {"name": "Alby"},
        "is_active": True,
    }
    registry = [
        {"sensor_code": "S1"},
        {**matching_fields, "sensor_code": "s1 "},
        {"sensor_code": "R"},
        {},
    ]
    registry.append(
        {
            **matching_fields,
            "sensor_code": "S2",
            "sensor_type": "air_quality",
            "is_active": None,
        }
    )
    result_df = upkeep.reconcile_registry(
        spark, export(sensor=[{}] * 3, sensor_registry=registry)
    )
    assert values(result_df, *result_df.columns, by="sensor_code") == [
        ("R", None, 3, 1, None, None, None, "registry_only"),
        ("S1", 1, 2, 2, False, False, False, "match"),
        ("S2", 2, 5, 1, True, False, True, "mismatch"),
        ("S3", 3, None, 0, None, None, None, "table_only"),
    ]


def test_reading_enrichment_uses_utc_and_requires_matching_sensor_type_and_city(
    spark, export
):
    readings = [
        {"reading_at": utc_timestamp("23:59:59.999999")},
        *[{"sensor_id": sensor_id} for sensor_id in (2, 3, 4)],
    ]
    sensors = [{"is_active": False}, {"city_id": 9}, {"sensor_type_id": 9}]
    enriched_df = reports.scan_readings(
        spark, export(sensor=sensors, sensor_reading=readings)
    )
    expected = [(1, "AIR_QUALITY", date(2024, 1, 30), 23)]
    assert (
        values(enriched_df, "reading_id", "sensor_type", "reading_date", "reading_hour")
        == expected
    )


def test_uptime_counts_overlaps_once_and_carries_over_midnight(spark, export):
    times = [
        "2023-12-31 23:50",
        "2024-01-01 10:00",
        "2024-01-01 10:00",
        "2024-01-01 10:05",
        "2024-01-01 23:59:59.5",
    ]
    uptime_df = examples.sensor_uptime(
        spark,
        export(sensor_reading=[{"reading_at": utc_timestamp(time)} for time in times]),
    )
    daily_stats = values(uptime_df, "reading_count", "fresh_seconds", by="report_date")
    assert daily_stats == [(4, 300 + 1200 + 0.5), (0, 899.5)] + [(0, 0)] * 28


def test_alert_resolved_at_midnight_counts_as_open_at_end_of_day(spark, export):
    resolution_times = [
        utc_timestamp("2024-01-31"),
        utc_timestamp("23:59:59.999999"),
        None,
    ]
    export_dir = export(
        city=[{}, {"city_name": "Calm"}],
        sensor=[{}, {"sensor_type_id": 2}, {"sensor_type_id": 3}],
        sensor_reading=[
            {"sensor_id": sensor_id, "is_anomaly": True}
            for sensor_id in (1, 2, 3, 3, 9)
        ],
        alert=[
            {"is_resolved": True, "alert_resolved_at": resolved_at}
            for resolved_at in resolution_times
        ],
    )
    history_df = examples.daily_health_history(spark, export_dir)
    last_day = values(
        history_df.filter("score_date = '2024-01-30'"),
        *history_df.columns[2:],
        by="city_id",
    )
    assert last_day == [(12, 1, 78, 2, -22), (0, 0, 100, 1, 0)]


def test_traffic_air_correlation_detects_inverse_relationship_at_one_hour_lag(
    spark, export
):
    readings = (
        make_hourly_readings(1, 2, 4, sensor_id=2)
        + make_hourly_readings(-10, -20, -40, start_hour=2)
        + make_hourly_readings(999, is_anomaly=True)
    )
    result_df = reports.traffic_air_correlation(
        spark, export(sensor=[{}, {"sensor_type_id": 2}], sensor_reading=readings)
    )
    expected = [(2, None), (3, pytest.approx(-1)), (2, None), (1, None)]
    assert values(result_df, "pair_count", "correlation", by="lag_hours") == expected


def test_sla_buckets_count_minute_boundaries(spark, export):
    resolution_times = [
        utc_timestamp("10:30:59"),
        utc_timestamp("10:31"),
        utc_timestamp("12:00:59"),
        utc_timestamp("12:01"),
        None,
    ]
    alerts = [
        {
            "alert_raised_at": utc_timestamp("10:00:59"),
            "is_resolved": True,
            "alert_resolved_at": resolved_at,
        }
        for resolved_at in resolution_times
    ]
    alerts += [
        {"sensor_id": 2},
        {"alert_raised_at": utc_timestamp("2023-12-31 23:59:59")},
    ]
    result_df = examples.sla_compliance(
        spark, export(sensor=[{"sensor_code": "a"}, {"sensor_code": "B"}], alert=alerts)
    )
    assert values(result_df, *result_df.columns[3:]) == [
        (6, 5, 1, 1, 2, 1, Decimal("75.5"), 20, "B, a")
    ]


def test_alert_context_24_hour_window_includes_both_bounds(spark, export):
    times = [
        "2024-01-29 11:59:59.999999",
        "2024-01-29 12:00",
        "12:00",
        "12:00",
        "12:00:00.000001",
    ]
    readings = [
        {"reading_at": utc_timestamp(time), "reading_value": value}
        for time, value in zip(times, (50, 1, 1, 2, 50))
    ]
    result_df = reports.alert_reading_context(
        spark, export(sensor_reading=readings, alert=[{}, {"sensor_id": 9}])
    )
    assert values(
        result_df,
        "reading_id",
        "matches_trigger",
        "readings_24h",
        "avg_value_24h",
        by="alert_id",
    ) == [
        (4, True, 3, Decimal("1.3333")),
        (None, None, 0, None),
    ]


def test_alert_backlog_includes_raised_time_and_excludes_resolved_time(spark, export):
    alerts = [
        {"is_resolved": True, "alert_resolved_at": resolved_at}
        for resolved_at in (utc_timestamp("16:00"), utc_timestamp("11:00"), None)
    ]
    backlog_df = examples.open_alert_backlog(
        spark, export(alert=[*alerts, {"alert_raised_at": utc_timestamp("23:00:01")}])
    )
    expected = [
        (utc_timestamp(time), 1, int(time == "15:00"))
        for time in ("12:00", "13:00", "14:00", "15:00", "2024-01-31")
    ]
    assert (
        values(
            backlog_df, "checked_at", "open_alerts", "overdue_alerts", by="checked_at"
        )
        == expected
    )


def test_breach_requires_value_strictly_above_latest_registry_threshold(spark, export):
    thresholds = [("S1", 0, 0), ("s1", 10, 20), ("S2", 0, 0), ("S2", None, None)]
    registry = [
        {"sensor_code": code, "thresholds": {"warning": warning, "critical": critical}}
        for code, warning, critical in thresholds
    ]
    readings = make_hourly_readings(
        10, "10.0001", 20, "20.0001"
    ) + make_hourly_readings(99, sensor_id=2)
    export_dir = export(
        sensor=[{}, {}], sensor_registry=registry, sensor_reading=readings
    )
    actual = values(
        detection.threshold_breach_alerts(spark, export_dir),
        "reading_id",
        "breach_level",
        "threshold_value",
    )
    assert sorted(actual) == [
        (2, "warning", 10),
        (3, "warning", 10),
        (4, "critical", 20),
    ]


def test_reading_at_twenty_median_absolute_deviations_is_not_flagged(spark, export):
    readings = make_hourly_readings(
        9, 9, 10, 10, 11, 11, 30, "-10.0001"
    ) + make_hourly_readings(5, 5, 5, 999, sensor_id=2)
    result_df = detection.implausible_reading_alerts(
        spark, export(sensor_reading=readings)
    )
    assert values(result_df, "reading_id", "median_value", "median_deviation") == [
        (8, 10, 1)
    ]


def test_stuck_sensor_run_requires_six_distinct_timestamps(spark, export):
    readings = (
        make_hourly_readings(*[1] * 5, *[2] * 6, 1)
        + make_hourly_readings(1)
        + make_hourly_readings(2, start_hour=6)
    )
    result_df = detection.stuck_sensor_runs(spark, export(sensor_reading=readings))
    assert values(result_df, *result_df.columns) == [
        (6, 1, 2, utc_timestamp("06:00"), utc_timestamp("11:00"), 7)
    ]


def test_anomaly_episodes_end_at_next_normal_reading(spark, export):
    readings = [
        {**row, "is_anomaly": row["reading_value"] != 0}
        for row in make_hourly_readings(0, 7, -3, 0, 0, 9)
    ]
    result_df = detection.anomaly_episodes(spark, export(sensor_reading=readings))
    assert values(result_df, *result_df.columns, by="first_reading_id") == [
        (
            2,
            1,
            utc_timestamp("02:00"),
            utc_timestamp("03:00"),
            2,
            -3,
            7,
            utc_timestamp("04:00"),
        ),
        (6, 1, utc_timestamp("06:00"), utc_timestamp("06:00"), 1, 9, 9, None),
    ]


def test_tag_anomaly_rates_normalise_tags_but_not_sensor_codes(spark, export):
    sensor_tags = [
        ("A", [" Road", "road ", "", None]),
        ("A", ["ROAD"]),
        ("B", ["park"]),
        (None, ["lost"]),
    ]
    events = [
        ("A", "2024-01-24", True),
        ("A", "2024-03-01", True),
        ("A", "12:00", None),
        ("a", "12:00", True),
    ]
    events.append(("A", "2024-01-23 23:59:59", True))
    export_dir = export(
        sensor_registry=[
            {"sensor_code": code, "tags": tags} for code, tags in sensor_tags
        ],
        sensor_events=[
            {
                "metadata": {"sensor_code": code},
                "event_at": utc_timestamp(time),
                "is_anomaly": is_anomaly,
            }
            for code, time, is_anomaly in events
        ],
    )
    result_df = examples.tag_anomaly_rates(spark, export_dir)
    assert values(result_df, *result_df.columns, by="tag") == [
        ("park", 1, 0, 0, None),
        ("road", 1, 3, 2, Decimal("66.67")),
    ]


def test_seasonal_baseline_uses_prior_normal_readings_from_same_day_type(spark, export):
    # Three weekdays give a mean of 12 and a standard deviation of 2. The 20th and the 27th are Saturdays.
    daily_values = [
        (18, 10),
        (19, 12),
        (22, 14),
        (20, 500),
        (23, 999),
        (24, 18),
        (25, "18.0001"),
        (27, 0),
    ]
    readings = [
        {
            "reading_at": utc_timestamp(f"2024-01-{day} 12:59"),
            "reading_value": value,
            "is_anomaly": value == 999,
        }
        for day, value in daily_values
    ]
    result_df = examples.seasonal_anomalies(spark, export(sensor_reading=readings))
    expected = [(3, 12, 2, False), (3, 12, 2, True), (1, 500, None, False)]
    assert values(result_df, *result_df.columns[2:], by="reading_id") == expected


def test_air_quality_map_weights_by_inverse_square_distance_across_antimeridian(
    spark, export
):
    # On the equator, the cell just west of the antimeridian is one cell from the first sensor and two from the second.
    sensors = [
        {"latitude": 0.005, "longitude": longitude} for longitude in (179.985, -179.985)
    ]
    readings = (
        make_hourly_readings(0, 20)
        + make_hourly_readings(60, sensor_id=2)
        + make_hourly_readings(999, is_anomaly=True)
    )
    cells_df = spatial.air_quality_map(
        spark, export(sensor=sensors, sensor_reading=readings), metres=2300
    )
    west_of_antimeridian_df = cells_df.filter("grid_row = 0 AND grid_col >= 17998")
    assert values(
        west_of_antimeridian_df, "sensor_count", "estimated_value", by="grid_col"
    ) == [
        (1, pytest.approx(10)),
        (2, pytest.approx((10 + 60 / 4) / (1 + 1 / 4))),
    ]


def test_city_json_parts_concatenate_to_full_document(spark, export, tmp_path):
    export_dir = export(
        city=[{}, {"city_name": "Empty"}],
        sensor=[{}] * 5,
        sensor_reading=make_hourly_readings(7, sensor_id=3),
    )
    dashboard.city_sensors_json(spark, export_dir, output=str(tmp_path / "whole"))
    dashboard.city_sensors_json_parts(
        spark, export_dir, part_size=2, output=str(tmp_path / "parts")
    )
    *parts, empty_city_part = sorted(
        read_json_lines(tmp_path / "parts"),
        key=lambda part: (part["CityID"], part["PartNumber"]),
    )
    [all_sensors] = [
        city["Sensors"]
        for city in read_json_lines(tmp_path / "whole")
        if city["CityID"] == 1
    ]
    assert [(part["PartCount"], part["Sensors"]) for part in parts] == [
        (3, all_sensors[:2]),
        (3, all_sensors[2:4]),
        (3, all_sensors[4:]),
    ]
    assert empty_city_part == {
        "CityID": 2,
        "CityName": "Empty",
        "PartNumber": 1,
        "PartCount": 1,
    }


def test_pagination_defaults_to_unfiltered_first_page_and_can_return_total_past_last_page(
    spark, export
):
    export_dir = export(
        sensor=[{"sensor_type_id": 3}],
        sensor_reading=[{"reading_at": utc_timestamp("2020-01-01")}, {}],
    )
    assert values(
        dashboard.readings_page(spark, export_dir), "reading_id", "total_count"
    ) == [(2, 2), (1, 2)]
    out_of_range_page_df = dashboard.readings_page(
        spark, export_dir, page=2, always_total=True
    )
    assert values(out_of_range_page_df, "reading_id", "total_count") == [(None, 2)]
