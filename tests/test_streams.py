"""Tests that streaming results match batch results across input splits, restarts and failed micro-batches."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from streetgauge.examples import REPORT_TIME
from streetgauge.jobs import ingest, rollups, streams
from streetgauge.jobs.sql import load_statement
from streetgauge.plans import sizes
from streetgauge.sources import changes, schemas
from streetgauge.sources.schemas import ALERT, EVENT, QUEUE_MESSAGE, READING
from streetgauge.sources.table import Batch
from streetgauge.streaming import live_tables, offline, queue
from streetgauge.streaming.runtime import Feed, read_parquet_stream
from tests import brute_force
from tests.support import (
    assert_same_rows,
    utc_timestamp,
    write_stream_input,
    make_message,
    outage_at,
    collect_records,
    rows_moved,
    run_sql,
    values,
)


@pytest.fixture(autouse=True)
def stopped_clock(monkeypatch):
    monkeypatch.setattr(streams, "clock", lambda as_of: REPORT_TIME)


def split_into_thirds(warehouse, spec, in_time_order: bool) -> list[list[dict]]:
    rows = collect_records(warehouse.read(spec))
    if in_time_order:
        rows.sort(key=lambda row: row[spec.day_column])
    return [rows[len(rows) * i // 3 : len(rows) * (i + 1) // 3] for i in range(3)]


def run_incremental_stream_with_failure(
    spark, job, warehouse, inbox, batches_by_spec: dict, failing_table: str
):
    """Feed batches one at a time, restarting the stream for each. The second fails once on `failing_table`."""
    for batch_index, batch in enumerate(zip(*batches_by_spec.values(), strict=True)):
        for spec, rows in zip(batches_by_spec, batch, strict=True):
            write_stream_input(inbox, spec, rows)
        if batch_index == 1:
            with outage_at(failing_table, StreamingQueryException):
                job(spark, warehouse.root, inbox=str(inbox))
        result_df = job(spark, warehouse.root, inbox=str(inbox))
    return result_df


@pytest.mark.parametrize(
    ("job", "inputs", "in_time_order", "failing_table"),
    [
        (streams.stream_hourly_snapshot, [READING], False, "analytics_snapshot"),
        (streams.stream_sensor_status, [READING], False, "latest_reading"),
        (streams.stream_city_health, [READING, ALERT], False, "city_health"),
        (
            streams.stream_unique_messages,
            [QUEUE_MESSAGE],
            False,
            "bronze_unique_messages",
        ),
        (streams.stream_critical_events, [EVENT], False, "critical_events"),
        (streams.stream_alert_storms, [ALERT], True, "open_burst"),
        (streams.stream_alert_recovery, [ALERT, READING], True, "early_reading"),
        (streams.stream_ingest, [QUEUE_MESSAGE], True, "analytics_snapshot"),
    ],
)
def test_incremental_stream_matches_batch_result(
    spark,
    awkward_export,
    warehouse_on,
    tmp_path,
    job,
    inputs,
    in_time_order,
    failing_table,
):
    warehouse = warehouse_on(awkward_export)
    batches_by_spec = {
        spec: split_into_thirds(warehouse, spec, in_time_order) for spec in inputs
    }
    result_df = run_incremental_stream_with_failure(
        spark, job, warehouse, tmp_path, batches_by_spec, failing_table
    )
    statement_name = (
        "hourly_snapshot" if job is streams.stream_hourly_snapshot else job.__name__
    )
    assert_same_rows(result_df, run_sql(awkward_export, load_statement(statement_name)))


@pytest.mark.parametrize(
    ("job", "last_table", "expected"),
    [
        (streams.stream_hourly_snapshot, "analytics_snapshot", "hourly_snapshot"),
        (streams.stream_sensor_status, "latest_reading", "stream_sensor_status"),
        (streams.stream_offline_alerts, "sensor_last_seen", "stream_offline_alerts"),
        (streams.stream_offline_alerts, "offline_clock", "stream_offline_alerts"),
        (streams.stream_alert_storms, "open_burst", "stream_alert_storms"),
    ],
)
def test_batch_replay_after_final_write_is_idempotent(
    spark, awkward_export, warehouse_on, job, last_table, expected
):
    warehouse = warehouse_on(awkward_export)
    with outage_at(last_table, StreamingQueryException, after_publishing=True):
        job(spark, warehouse.root)
    assert_same_rows(
        job(spark, warehouse.root), run_sql(awkward_export, load_statement(expected))
    )


def test_hourly_city_aggregates_are_not_shuffled_per_window(spark, export, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    times = [
        utc_timestamp("1969-12-10 00:30") + timedelta(hours=hour)
        for hour in range(1000)
    ]
    export_dir = export(
        sensor_reading=[
            {"reading_at": time, "is_anomaly": time.hour == 23} for time in times
        ],
        alert=[{"alert_raised_at": time} for time in times[::50]],
    )
    with rows_moved(spark) as metrics:
        scores_df = streams.stream_city_health(spark, export_dir)
    assert_same_rows(
        scores_df, run_sql(export_dir, load_statement("stream_city_health"))
    )
    assert metrics["shuffled"] < 6 * len(times)


def test_city_health_aggregates_large_batch_in_small_tasks(
    spark, export, as_if_large, configure, monkeypatch
):
    configure("spark.sql.shuffle.partitions", 1)
    monkeypatch.setattr(sizes, "ROWS_PER_TASK", 200)
    city_ids = range(1, 21)
    sensors = [
        {"city_id": city_id, "sensor_type_id": 1 + i % 3}
        for city_id in city_ids
        for i in range(30)
    ]
    readings = [
        {"sensor_id": sensor_id, "reading_at": utc_timestamp(f"{hour:02d}:00")}
        for sensor_id in range(1, 601)
        for hour in range(10)
    ]
    export_dir = export(sensor=sensors, sensor_reading=readings)
    with rows_moved(spark) as metrics:
        scores_df = streams.stream_city_health(spark, export_dir)
    assert_same_rows(
        scores_df, run_sql(export_dir, load_statement("stream_city_health"))
    )
    assert metrics["largest_task"] < len(readings) / 4
    assert spark.conf.get("spark.sql.shuffle.partitions") == "1"


@pytest.mark.parametrize("ahead", [ALERT, READING], ids=lambda spec: spec.name)
def test_finds_recoveries_regardless_of_which_input_arrives_first(
    spark, awkward_export, warehouse_on, tmp_path, ahead
):
    warehouse = warehouse_on(awkward_export)
    batches_by_spec = {}
    for spec in (ALERT, READING):
        first, second, third = split_into_thirds(warehouse, spec, in_time_order=True)
        batches_by_spec[spec] = (
            [first + second + third, [], []]
            if spec is ahead
            else [[], first + second, third]
        )
    result_df = run_incremental_stream_with_failure(
        spark,
        streams.stream_alert_recovery,
        warehouse,
        tmp_path,
        batches_by_spec,
        "waiting_alert",
    )
    assert_same_rows(
        result_df, run_sql(awkward_export, load_statement("stream_alert_recovery"))
    )


def test_ingest_restores_baseline_after_restart_and_populates_all_tables(
    spark, export, warehouse_on, tmp_path
):
    warehouse = warehouse_on(export())
    # The last message body is deliberately malformed.
    batches = [
        [
            make_message(10, "01:00"),
            make_message(12, "02:00"),
            make_message(14, "03:00"),
        ],
        [make_message(19, "03:30"), {"body": "{bad"}],
    ]
    run_incremental_stream_with_failure(
        spark,
        streams.stream_ingest,
        warehouse,
        tmp_path,
        {QUEUE_MESSAGE: batches},
        "alert",
    )

    assert warehouse.read(schemas.BRONZE_MESSAGE).count() == 5
    assert (
        len(set(values(warehouse.read(READING), "reading_id")))
        == warehouse.read(READING).count()
        == 4
    )
    assert values(warehouse.read(ALERT), "trigger_value", "threshold_value") == [
        (19, 18)
    ]
    assert values(warehouse.read(schemas.DEAD_LETTER), "reason", "raw_payload") == [
        ("malformed", "{bad")
    ]
    assert values(
        warehouse.read(schemas.SNAPSHOT),
        "reading_count",
        "alert_count",
        by="snapshot_hour",
    ) == [(1, 0), (1, 0), (2, 1)]
    assert values(warehouse.read(schemas.SENSOR), "updated_at")[0] > utc_timestamp(
        "03:30"
    )


def test_small_batch_does_not_scan_stored_readings_or_rewrite_sensors(
    spark, export, warehouse_on, tmp_path
):
    warehouse = warehouse_on(export(sensor=[{}] * 3000))
    # Seed 1,000 readings per hour from midnight for sensor 1, with one append per hour to mimic streaming writes.
    for hour in range(20):
        readings_df = spark.range(
            1000 * hour, 1000 * (hour + 1), numPartitions=1
        ).selectExpr(
            "id AS reading_id",
            "1 AS sensor_id",
            "10 + id % 2 * 2 AS reading_value",
            f"timestamp_seconds({utc_timestamp('00:00').timestamp():.0f} + id * 3.6) AS reading_at",
            "NULL AS raw_payload",
            "false AS is_anomaly",
        )
        warehouse.table(READING).append(readings_df)
    for batch in (
        [make_message(11, "20:01")],
        [make_message(99, "20:02"), make_message(1, "20:02", "S2")],
    ):
        write_stream_input(tmp_path, QUEUE_MESSAGE, batch)
        with rows_moved(spark) as metrics:
            result_df = streams.stream_ingest(
                spark, warehouse.root, inbox=str(tmp_path)
            )

    # Sensor code and city lookups scan the sensor table a few times. The 20,000 stored readings are not scanned.
    assert metrics["read"] < 5 * 3000 and metrics["written"] < 100
    assert values(
        result_df.filter("is_anomaly"), "reading_value", "threshold_value"
    ) == [(99, 14)]
    assert values(warehouse.read(schemas.SNAPSHOT), "reading_count", "max_value") == [
        (3, 99)
    ]


def test_ingest_scans_batch_once_for_sensors_and_timestamps(
    spark, export, warehouse_on, tmp_path
):
    warehouse = warehouse_on(export(sensor=[{}] * 100))
    messages = [
        make_message(1, f"12:{minute:02d}", f"S{sensor_id}")
        for sensor_id in range(1, 101)
        for minute in range(50)
    ]
    write_stream_input(tmp_path, QUEUE_MESSAGE, messages)
    with rows_moved(spark) as metrics:
        streams.stream_ingest(spark, warehouse.root, inbox=str(tmp_path))

    # The other scans come from the bronze write, ID assignment, scoring and writing each output table.
    assert metrics["read"] < 14 * len(messages)
    assert values(warehouse.read(schemas.SNAPSHOT), "reading_count") == [len(messages)]


def test_ingest_stays_exact_across_hours_with_interleaved_batch_writer(
    spark, export, warehouse_on, tmp_path_factory
):
    start = utc_timestamp("2024-01-29 09:00")
    history = [
        {"reading_at": start + timedelta(minutes=20 * n), "reading_value": n * n % 11}
        for n in range(76)
    ]
    messages = [
        make_message(10 ** (3 + n), time)
        for n, time in enumerate(["10:10", "10:50", "12:00", "12:30", "12:40"])
    ]
    messages = [
        {**message, "message_id": message_id}
        for message_id, message in enumerate(messages)
    ]
    backlog = [
        make_message(5000, "12:31", timestamp=f"2024-01-30T{time}Z")
        for time in ("03:00", "12:35")
    ]
    warehouse = warehouse_on(export(sensor_reading=history))
    inbox = tmp_path_factory.mktemp("inbox")
    for message in messages:
        if message is messages[-1]:
            source = write_stream_input(
                tmp_path_factory.mktemp("backlog"), QUEUE_MESSAGE, backlog
            )
            ingest.ingest_readings(spark, warehouse.root, source=source)
        write_stream_input(inbox, QUEUE_MESSAGE, [message])
        result_df = streams.stream_ingest(spark, warehouse.root, inbox=str(inbox))

    stored_readings = values(warehouse.read(READING), "reading_at", "reading_value")
    thresholds_by_time = dict(values(result_df, "reading_at", "threshold_value"))
    for message in messages:
        enqueued_at = message["enqueued_at"]
        visible_readings = [
            (time, value)
            for time, value in stored_readings
            if value != 5000 or message is messages[-1]
        ]
        mean, std = brute_force.mean_and_std(
            [
                value
                for time, value in visible_readings
                if enqueued_at - timedelta(days=1) <= time < enqueued_at
            ]
        )
        assert thresholds_by_time[enqueued_at] == mean + 3 * std
    snapshots_df = warehouse.read(schemas.SNAPSHOT).select(
        rollups.hourly_snapshot(spark, warehouse.root).columns
    )
    assert values(snapshots_df, "reading_count", by="snapshot_hour") == [3, 4]
    assert snapshots_df.subtract(
        rollups.hourly_snapshot(spark, warehouse.root)
    ).isEmpty()


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (streams.stream_sensor_status, {live_tables.LATEST_READING: [7]}),
        (
            streams.stream_offline_alerts,
            {offline.LAST_SEEN: [7], offline.OFFLINE_ALERT: [2]},
        ),
    ],
)
def test_small_batch_writes_only_changed_sensors(
    spark, export, warehouse_on, tmp_path, job, tables
):
    warehouse = warehouse_on(export(sensor=[{}] * 50))
    # Sensor 1 exceeds the offline timeout in the first batch, and sensor 2 in the second.
    initial_readings = [
        {
            "sensor_id": n,
            "reading_at": utc_timestamp({1: "09:00", 2: "11:46"}.get(n, "12:00")),
        }
        for n in range(1, 51)
    ]
    for batch in (
        initial_readings,
        [{"sensor_id": 7, "reading_at": utc_timestamp("12:02")}],
    ):
        write_stream_input(tmp_path, READING, batch)
        job(spark, warehouse.root, inbox=str(tmp_path))
    second_batch = Batch(
        (
            "latest_readings-inbox"
            if job is streams.stream_sensor_status
            else "offline_alerts-inbox"
        ),
        1,
    )
    assert {
        spec: values(warehouse.table(spec).read_batch(second_batch), "sensor_id")
        for spec in tables
    } == tables


def test_compaction_removes_superseded_state(
    spark, export, warehouse_on, tmp_path, monkeypatch
):
    monkeypatch.setattr(changes, "WRITES_PER_FOLD", 2)
    warehouse = warehouse_on(export())
    for value, time in [(1, "10:00"), (2, "11:00")]:
        write_stream_input(
            tmp_path,
            READING,
            [{"reading_value": value, "reading_at": utc_timestamp(time)}],
        )
        status_df = streams.stream_sensor_status(
            spark, warehouse.root, inbox=str(tmp_path)
        )
    assert (
        values(status_df, "latest_value")
        == values(warehouse.read(live_tables.LATEST_READING), "latest_value")
        == [2]
    )


def test_deduplicates_redelivery_without_scanning_full_partition(
    spark, warehouse_on, tmp_path
):
    warehouse = warehouse_on()
    messages = [
        {"message_id": n, "enqueued_at": utc_timestamp("00:00") + timedelta(seconds=n)}
        for n in range(5000)
    ]
    for batch in (messages[:10], messages[10:], [messages[3], {"message_id": 5000}]):
        write_stream_input(tmp_path, QUEUE_MESSAGE, batch)
        with rows_moved(spark) as metrics:
            deduplicated_df = streams.stream_unique_messages(
                spark, warehouse.root, inbox=str(tmp_path)
            )
    assert metrics["read"] < 100 and deduplicated_df.count() == 5001


def test_offline_alert_is_written_while_sensor_is_still_offline(
    spark, export, warehouse_on, tmp_path
):
    warehouse = warehouse_on(export(sensor=[{}, {}]))

    def process_readings(*readings):
        write_stream_input(
            tmp_path,
            READING,
            [
                {"sensor_id": sensor_id, "reading_at": utc_timestamp(time)}
                for sensor_id, time in readings
            ],
        )
        alerts_df = streams.stream_offline_alerts(
            spark, warehouse.root, inbox=str(tmp_path)
        )
        return values(alerts_df, "sensor_id", "alert_raised_at", "back_at")

    assert process_readings((1, "10:00"), (2, "10:15")) == []
    assert process_readings((2, "10:16"), (2, "08:00")) == [
        (1, utc_timestamp("10:15"), None)
    ]
    assert process_readings((1, "10:20")) == [
        (1, utc_timestamp("10:15"), utc_timestamp("10:20"))
    ]
    offline.advance_clock(warehouse, REPORT_TIME)
    open_alerts_df = offline.read_offline_alerts(warehouse).filter("back_at IS NULL")
    assert values(open_alerts_df, "sensor_id", by="sensor_id") == [1, 2]


def test_offline_alerts_retain_only_reporting_gaps_from_batch(
    spark, export, warehouse_on, tmp_path
):
    warehouse = warehouse_on(export(sensor=[{}] * 100))
    # The first batch has no stored sensor state to look up; later batches need an extra scan for that lookup.
    for start, expected_scans in [("00:00", 1), ("12:00", 2)]:
        times = [utc_timestamp(start) + timedelta(minutes=15 * i) for i in range(40)]
        readings = [
            {"sensor_id": sensor_id, "reading_at": time}
            for sensor_id in range(1, 101)
            for time in times
        ]
        write_stream_input(tmp_path, READING, readings)
        with rows_moved(spark) as metrics:
            alerts_df = streams.stream_offline_alerts(
                spark, warehouse.root, inbox=str(tmp_path)
            )
        assert (
            metrics["read"] < (expected_scans + 1) * len(readings)
            and metrics["written"] < len(readings) / 4
        )
    assert (
        values(alerts_df, "last_seen_at", "back_at")
        == [(utc_timestamp("09:45"), utc_timestamp("12:00"))] * 100
    )


def test_offline_alerts_ignore_null_duplicate_and_late_readings(
    spark, export, warehouse_on, tmp_path
):
    warehouse = warehouse_on(export(sensor=[{}, {}, {"is_active": None}, {}]))
    first_batch = [
        (1, "10:00"),
        (1, "10:15"),
        (1, None),
        (2, "10:05"),
        (3, "08:00"),
        (4, None),
        (None, "23:00"),
    ]
    last_batch = [
        (1, "08:00"),
        (1, "09:00"),
        (1, "10:15"),
        (1, "10:31"),
        (None, "23:30"),
        (9, "23:30"),
    ]
    for batch in (first_batch, [], last_batch):
        rows = [
            {
                "reading_id": 1,
                "sensor_id": sensor_id,
                "reading_at": time and utc_timestamp(time),
            }
            for sensor_id, time in batch
        ]
        write_stream_input(tmp_path, READING, rows * 2)
        alerts_df = streams.stream_offline_alerts(
            spark, warehouse.root, inbox=str(tmp_path)
        )
    actual = values(alerts_df, "sensor_id", "last_seen_at", "back_at", by="sensor_id")
    assert actual == [
        (1, utc_timestamp("10:15"), utc_timestamp("10:31")),
        (2, utc_timestamp("10:05"), None),
    ]


def test_snapshot_stream_rejects_already_aggregated_history(
    spark, export, warehouse_on
):
    warehouse = warehouse_on(export(sensor_reading=[{}]))
    rollups.refresh_hourly_snapshot(spark, warehouse.root)
    with pytest.raises(ValueError, match="twice"):
        streams.stream_hourly_snapshot(spark, warehouse.root)


def test_stream_can_switch_source_from_history_to_inbox(
    spark, export, warehouse_on, tmp_path
):
    warehouse = warehouse_on(export(alert=[{}], sensor_reading=[{}]))
    write_stream_input(tmp_path, ALERT, [])
    write_stream_input(
        tmp_path, READING, [{"reading_id": 2, "reading_at": utc_timestamp("12:30")}]
    )
    for inbox in (None, str(tmp_path)):
        snapshots_df = streams.stream_hourly_snapshot(
            spark, warehouse.root, inbox=inbox
        )
        recoveries_df = streams.stream_alert_recovery(
            spark, warehouse.root, inbox=inbox
        )
    assert (
        values(snapshots_df, "reading_count")
        == values(recoveries_df, "recovery_reading_id")
        == [2]
    )


def test_running_stream_picks_up_new_files(spark, warehouse_on, tmp_path):
    warehouse = warehouse_on()
    input_dir = write_stream_input(tmp_path, QUEUE_MESSAGE, [{}])
    stream_input = Feed("live", every=timedelta(seconds=0.2))
    query = queue.start_unique_messages(
        read_parquet_stream(spark, input_dir, QUEUE_MESSAGE), warehouse, stream_input
    )
    try:
        query.processAllAvailable()
        write_stream_input(tmp_path, QUEUE_MESSAGE, [{}, {}])
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(
        warehouse.read(queue.UNIQUE_MESSAGE), "message_id", by="message_id"
    ) == [1, 2]
