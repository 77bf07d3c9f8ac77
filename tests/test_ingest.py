"""Tests for the ingest jobs' warehouse writes and failure recovery. All message bodies are synthetic."""

import json
from contextlib import nullcontext
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from streetgauge.examples import INGEST_TIME
from streetgauge.examples import REPORT_TIME
from streetgauge.functions.decimals import MAX_MEASUREMENT
from streetgauge.jobs import ingest
from streetgauge.sources import schemas
from streetgauge.sources.schemas import (
    ALERT,
    BULK_PAYLOAD,
    DEAD_LETTER,
    QUEUE_MESSAGE,
    READING,
    SENSOR,
)
from tests.support import (
    utc_timestamp,
    write_stream_input,
    make_df,
    make_message,
    outage_at,
    collect_records,
    make_hourly_readings,
    values,
)

SENSORS = [{}, {"is_active": False}, {}]
MESSAGES = [
    make_message(19, code="s1 ", timestamp="2024-01-30T03:30:00Z"),
    make_message(1, code="S2"),
    make_message(1, code="NOBODY"),
    make_message(1, code=""),
    {"body": "{bad"},
]


def make_gateway_payload(*elements) -> dict:
    return {
        "body": json.dumps(
            [{"sensor_code": "S1", "value": 12, **element} for element in elements]
        )
    }


def test_ingest_writes_readings_alerts_and_dead_letters_idempotently(
    spark, export, warehouse_on
):
    warehouse = warehouse_on(
        export(
            sensor=SENSORS,
            sensor_reading=make_hourly_readings(10, 12, 14),
            alert=[{}],
            queue_messages=MESSAGES,
        )
    )
    [ingested_row] = collect_records(
        ingest.ingest_readings(spark, warehouse.root, as_of=INGEST_TIME)
    )
    assert collect_records(ingest.ingest_readings(spark, warehouse.root)) == [
        ingested_row
    ]

    *existing_readings, new_reading = collect_records(
        warehouse.read(READING).orderBy("reading_id")
    )
    assert len(existing_readings) == 3
    assert new_reading == {
        "reading_id": ingested_row["reading_id"],
        "sensor_id": 1,
        "reading_value": 19,
        "reading_at": utc_timestamp("03:30"),
        "raw_payload": MESSAGES[0]["body"],
        "is_anomaly": True,
    }
    alerts = values(
        warehouse.read(ALERT).filter("alert_id > 1"),
        "trigger_value",
        "threshold_value",
        "alert_raised_at",
        "is_resolved",
    )
    assert alerts == [(19, 18, utc_timestamp("03:30"), False)]
    assert values(warehouse.read(DEAD_LETTER), "reason", by="source_id") == [
        "inactive_sensor",
        "unknown_sensor",
        "malformed",
    ]
    assert values(warehouse.read(SENSOR), "updated_at", by="sensor_id") == [
        INGEST_TIME,
        utc_timestamp("2023-01-01"),
        utc_timestamp("2023-01-01"),
    ]


def test_new_batch_is_scored_against_previously_ingested_readings(
    spark, export, warehouse_on, tmp_path
):
    warehouse = warehouse_on(
        export(
            queue_messages=[
                make_message(10, "01:00"),
                make_message(12, "02:00"),
                make_message(14, "03:00"),
            ]
        )
    )
    ingest.ingest_readings(spark, warehouse.root)
    source = write_stream_input(
        tmp_path,
        QUEUE_MESSAGE,
        [make_message(19, "04:00", timestamp="2020-01-01T00:00:00Z")],
    )
    ingested_df = ingest.ingest_readings(
        spark,
        warehouse.root,
        source=source,
        time_basis="arrival",
        threshold=Decimal(99),
    )
    assert values(ingested_df, "reading_at", "alert_raised") == [
        (utc_timestamp("04:00"), True)
    ]
    assert values(warehouse.read(ALERT), "threshold_value") == [99]
    assert len(set(values(warehouse.read(READING), "reading_id"))) == 4


def test_load_handles_extreme_values_and_timestamps(spark, export, warehouse_on):
    near_max_readings = make_hourly_readings(MAX_MEASUREMENT, MAX_MEASUREMENT - 10)
    messages = [
        make_message(0),
        make_message(1, timestamp="0001-01-01T00:00:00Z"),
        make_message(1, timestamp="9999-12-31T23:59:59Z"),
    ]
    warehouse = warehouse_on(
        export(sensor_reading=near_max_readings, queue_messages=messages)
    )
    assert values(
        ingest.bronze_to_gold(spark, warehouse.root), "alert_count", by="snapshot_hour"
    ) == [0, 1, 0]
    assert values(warehouse.read(ALERT), "threshold_value") == [MAX_MEASUREMENT]


def test_payload_with_invalid_elements_is_partially_ingested(
    spark, export, warehouse_on
):
    mixed_payload = make_gateway_payload(
        {},
        {"timestamp": "?"},
        {"sensor_code": "NOBODY"},
        {"sensor_code": "S2"},
        {"value": "x"},
        {"sensor_code": None},
    )
    warehouse = warehouse_on(
        export(
            sensor=SENSORS,
            bulk_payloads=[
                mixed_payload,
                {"body": "[]"},
                {"body": " "},
                {"body": "[{"},
            ],
        )
    )
    result_df = ingest.bulk_ingest(spark, warehouse.root)
    assert values(
        result_df,
        "status",
        "success_count",
        "failure_count",
        "skipped_count",
        by="payload_id",
    ) == [
        ("partial", 2, 2, 2),
        ("ok", 0, 0, 0),
        ("blank", 0, 0, 0),
        ("malformed", 0, 0, 0),
    ]
    assert values(
        warehouse.read(DEAD_LETTER).orderBy("source_id", "element_index"), "reason"
    ) == [
        "unknown_sensor",
        "inactive_sensor",
        "no_value",
        "no_code",
        "blank",
        "malformed",
    ]


def test_arrival_time_baseline_includes_earlier_elements_of_same_payload(spark, export):
    export_dir = export(
        bulk_payloads=[
            make_gateway_payload(*[{"value": value} for value in (10, 12, 14, 19)])
        ]
    )
    assert values(
        ingest.bulk_ingest(spark, export_dir, time_basis="arrival", as_of=REPORT_TIME),
        "anomaly_count",
    ) == [1]


def test_bronze_to_gold_recovers_from_failure_at_each_write(
    spark, export, warehouse_on
):
    export_dir = export(
        sensor=SENSORS,
        sensor_reading=make_hourly_readings(10, 12, 14),
        queue_messages=MESSAGES,
        bulk_payloads=[make_gateway_payload({})],
    )
    reference_warehouse = warehouse_on(export_dir)
    recovery_warehouse = warehouse_on(export_dir)
    expected = collect_records(
        ingest.bronze_to_gold(
            spark, reference_warehouse.root, as_of=INGEST_TIME
        ).orderBy("snapshot_hour")
    )
    assert [
        (row["new_readings"], row["reading_count"], row["alert_count"])
        for row in expected
    ] == [(1, 2, 1), (1, 1, 0)]

    failing_tables = [
        schemas.BRONZE_PAYLOAD,
        schemas.INGEST_LOG,
        ALERT,
        schemas.SNAPSHOT,
        schemas.DAILY_SUMMARY,
    ]
    for spec in failing_tables:
        with outage_at(spec.name):
            ingest.bronze_to_gold(spark, recovery_warehouse.root, as_of=INGEST_TIME)
    assert (
        collect_records(
            ingest.bronze_to_gold(
                spark, recovery_warehouse.root, as_of=INGEST_TIME
            ).orderBy("snapshot_hour")
        )
        == expected
    )

    def collect_without_generated_ids(warehouse, spec):
        df = warehouse.read(spec).drop(
            "reading_id", "alert_id", "snapshot_id", "summary_id"
        )
        return collect_records(df.orderBy(*df.columns))

    for spec in [*failing_tables, schemas.BRONZE_MESSAGE, READING, DEAD_LETTER, SENSOR]:
        assert (
            collect_without_generated_ids(recovery_warehouse, spec)
            == collect_without_generated_ids(reference_warehouse, spec)
            != []
        ), spec.name
    assert values(
        reference_warehouse.read(schemas.DAILY_SUMMARY),
        "total_readings",
        "total_anomalies",
    ) == [(5, 1)]


def test_dead_letters_are_ingested_after_sensor_is_activated(
    spark, export, warehouse_on
):
    history = make_hourly_readings(10, 12, 14, sensor_id=2)
    warehouse = warehouse_on(
        export(sensor=SENSORS, sensor_reading=history, queue_messages=MESSAGES)
    )
    ingest.ingest_readings(spark, warehouse.root)
    warehouse.table(SENSOR).replace(make_df(spark, SENSOR, [{}, {}]))
    with outage_at(DEAD_LETTER.name):
        ingest.retry_dead_letters(spark, warehouse.root)

    assert values(
        ingest.retry_dead_letters(spark, warehouse.root), "source_id", "is_anomaly"
    ) == [(2, True)]
    assert values(
        warehouse.read(READING).filter("sensor_id = 2"),
        "reading_value",
        by="reading_at",
    ) == [10, 12, 14, 1]
    assert values(warehouse.read(DEAD_LETTER), "reason", by="source_id") == [
        "unknown_sensor",
        "malformed",
    ]


@pytest.mark.parametrize("failing", [READING, DEAD_LETTER], ids=lambda spec: spec.name)
def test_interrupted_retry_writes_no_duplicates_when_another_sensor_is_activated(
    spark, export, warehouse_on, failing
):
    messages = [make_message(1, code="S1"), make_message(2, code="S2")]
    warehouse = warehouse_on(
        export(sensor=[{"is_active": False}] * 2, queue_messages=messages)
    )
    ingest.ingest_readings(spark, warehouse.root)
    warehouse.table(SENSOR).replace(make_df(spark, SENSOR, [{}, {"is_active": False}]))
    with outage_at(failing.name):
        ingest.retry_dead_letters(spark, warehouse.root)
    warehouse.table(SENSOR).replace(make_df(spark, SENSOR, [{}, {}]))

    assert values(
        ingest.retry_dead_letters(spark, warehouse.root), "sensor_id", by="sensor_id"
    ) == [1, 2]
    assert values(warehouse.read(READING), "reading_value", by="sensor_id") == [1, 2]
    assert warehouse.read(DEAD_LETTER).isEmpty()


@pytest.mark.parametrize(
    ("job", "failing"),
    [
        (ingest.ingest_readings, [schemas.INGEST_LOG, READING, DEAD_LETTER]),
        (ingest.bulk_ingest, [ALERT, schemas.SENSOR_TOUCH]),
        (
            ingest.bronze_to_gold,
            [schemas.BRONZE_PAYLOAD, READING, schemas.DAILY_SUMMARY],
        ),
    ],
)
def test_backlog_growing_between_failed_runs_is_ingested_exactly_once(
    spark, export, warehouse_on, tmp_path, job, failing
):
    warehouse = warehouse_on(export())
    expected_values = []
    for run_number, spec in enumerate([*failing, None], 1):
        # Each run receives one new message, a redelivery of the first, and a new payload with two elements.
        messages = [
            {**make_message(value), "message_id": value} for value in (run_number, 1)
        ]
        queue_source = write_stream_input(tmp_path, QUEUE_MESSAGE, messages)
        gateway_source = write_stream_input(
            tmp_path,
            BULK_PAYLOAD,
            [
                {
                    **make_gateway_payload(*[{"value": -run_number}] * 2),
                    "payload_id": run_number,
                }
            ],
        )
        source_kwargs, new_values = {
            ingest.ingest_readings: ({"source": queue_source}, [run_number, 1]),
            ingest.bulk_ingest: ({"source": gateway_source}, [-run_number] * 2),
            ingest.bronze_to_gold: (
                {"queue_source": queue_source, "gateway_source": gateway_source},
                [run_number, 1, -run_number, -run_number],
            ),
        }[job]
        expected_values += new_values
        with outage_at(spec.name) if spec else nullcontext():
            result_df = job(spark, warehouse.root, **source_kwargs)

    assert values(
        warehouse.read(READING), "reading_value", by="reading_value"
    ) == sorted(expected_values)
    if job is ingest.bronze_to_gold:
        assert values(result_df, "new_readings", "reading_count") == [
            (len(expected_values), len(expected_values))
        ]
        assert values(warehouse.read(schemas.DAILY_SUMMARY), "total_readings") == [
            len(expected_values)
        ]
        assert (
            warehouse.read(schemas.BRONZE_MESSAGE).count()
            == 2 * warehouse.read(schemas.BRONZE_PAYLOAD).count()
            == 8
        )
    elif job is ingest.bulk_ingest:
        assert values(result_df, "success_count") == [2, 2, 2]
    else:
        assert values(result_df, "reading_value", by="reading_value") == sorted(
            expected_values
        )


def test_thousands_of_sparse_dates_are_scored_and_written_to_few_partitions(
    spark, export, warehouse_on, tmp_path
):
    warehouse = warehouse_on(export())
    all_dates = [date(2010, 1, 1) + timedelta(days=n) for n in range(5000)]
    for arrival_time, batch_dates, values_by_hour in [
        ("12:00", all_dates, {1: 10, 2: 12, 3: 14}),
        ("13:00", all_dates[::2], {4: 10**6}),
    ]:
        messages = [
            make_message(value, arrival_time, timestamp=f"{day}T0{hour}:00:00Z")
            for day in batch_dates
            for hour, value in values_by_hour.items()
        ]
        source = write_stream_input(tmp_path, QUEUE_MESSAGE, messages)
        ingest.bronze_to_gold(spark, warehouse.root, queue_source=source)

    assert (
        warehouse.read(READING).count()
        == warehouse.read(schemas.SNAPSHOT).count()
        == 17_500
    )
    assert values(warehouse.read(ALERT), "trigger_value") == [10**6] * 2500
    assert (
        values(
            warehouse.read(schemas.DAILY_SUMMARY), "total_readings", by="summary_date"
        )
        == [4, 3] * 2500
    )
    for spec in (READING, ALERT, schemas.SNAPSHOT, schemas.DAILY_SUMMARY):
        partition_dirs = {
            Path(path).parent
            for path in warehouse.read(spec).inputFiles()
            if "/day=" in path
        }
        assert len(partition_dirs) <= 2


def test_unknown_time_basis_raises_value_error(spark, export):
    with pytest.raises(ValueError, match="time_basis"):
        ingest.ingest_readings(spark, export(), time_basis="device")


def test_resolve_alerts_updates_only_requested_open_alerts_and_is_idempotent(
    spark, export, warehouse_on
):
    alerts = [
        {"notes": "old"},
        {"notes": "old"},
        {"is_resolved": True},
        {"notes": "untouched"},
    ]
    requests = [
        {"alert_id": 1, "notes": "too late", "requested_at": utc_timestamp("14:00")},
        {"alert_id": 1},
        {"alert_id": 2, "notes": ""},
        {"alert_id": 3},
        {"alert_id": 9},
        {"alert_id": None},
    ]
    warehouse = warehouse_on(export(alert=alerts, resolve_requests=requests))
    with outage_at(ALERT.name):
        ingest.resolve_alerts(spark, warehouse.root)
    for expected_request_ids in ([2, 3], []):
        outcomes_df = ingest.resolve_alerts(spark, warehouse.root)
        assert (
            values(
                outcomes_df.filter("outcome = 'resolved'"),
                "request_id",
                by="request_id",
            )
            == expected_request_ids
        )
        assert values(
            warehouse.read(ALERT),
            "is_resolved",
            "alert_resolved_at",
            "notes",
            by="alert_id",
        ) == [
            (True, utc_timestamp("13:00"), "old"),
            (True, utc_timestamp("13:00"), ""),
            (True, None, None),
            (False, None, "untouched"),
        ]
        reasons = values(
            warehouse.read(schemas.REJECTED_REQUEST), "reason", by="request_id"
        )
        assert reasons == [
            "already_resolved",
            "already_resolved",
            "unknown_alert",
            "unknown_alert",
        ]
