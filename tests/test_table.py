"""Tests for atomic, idempotent table writes on top of a read-only export."""

from datetime import timedelta
from pathlib import Path

import pytest

from streetgauge.operators.upkeep import delete_expired_rows
from streetgauge.sources.schemas import ALERT, READING, SENSOR
from streetgauge.sources.table import Batch
from streetgauge.sources.warehouse import Warehouse
from tests.support import utc_timestamp, make_df, outage_at, values

MONDAY = utc_timestamp("2024-01-29 23:59:59.999999")
TUESDAY = utc_timestamp("2024-01-30")


def get_reading_ids(df):
    return values(df, "reading_id", by="reading_id")


def test_writes_overlay_export_without_modifying_it(spark, export, warehouse_on):
    export_dir = export(
        sensor_reading=[{"reading_at": MONDAY}, {"reading_at": TUESDAY}]
    )
    original_contents = {path: path.read_bytes() for path in Path(export_dir).iterdir()}
    warehouse = warehouse_on(export_dir)
    warehouse.table(READING).append(
        make_df(spark, READING, [{"reading_id": 3, "reading_at": MONDAY}])
    )
    warehouse.table(READING).replace(
        make_df(spark, READING, [{"reading_id": 4}]), days=["2024-01-30"]
    )

    reopened = Warehouse.open(spark, warehouse.root)
    assert get_reading_ids(reopened.read(READING)) == [1, 3, 4]
    assert (
        get_reading_ids(reopened.read(READING, days=["2024-01-29"]))
        == get_reading_ids(reopened.read(READING, until=TUESDAY))
        == [1, 3]
    )
    assert {
        path: path.read_bytes() for path in Path(export_dir).iterdir()
    } == original_contents


def test_time_range_read_prunes_partitions(spark, warehouse_on):
    table = warehouse_on().table(READING)
    table.append(
        make_df(
            spark,
            READING,
            [{"reading_at": utc_timestamp("0001-01-01")}, {"reading_at": MONDAY}, {}],
        )
    )
    assert {
        Path(path).parent.name for path in table.read(since=TUESDAY).inputFiles()
    } == {"day=2024-01-30"}
    assert get_reading_ids(table.read(days=["0001-01-01"])) == [1]


def test_overflow_dates_support_read_replace_and_expiry(spark, export, warehouse_on):
    rows = [
        {"reading_id": n, "reading_at": utc_timestamp("2020-01-01") + timedelta(days=n)}
        for n in range(300)
    ]
    table = warehouse_on(export(sensor_reading=rows[::2])).table(READING)
    table.append(make_df(spark, READING, rows[1::2]))
    assert (
        get_reading_ids(table.read(days=["2020-01-02", "2020-01-03"]))
        == get_reading_ids(table.read(until=utc_timestamp("2020-01-04")))[1:]
        == [1, 2]
    )

    table.replace(
        make_df(spark, READING, [{**rows[1], "reading_id": 1000}]),
        days=["2020-01-02", "2020-01-03"],
    )
    assert get_reading_ids(table.read()) == [0, *range(3, 300), 1000]
    delete_expired_rows(table, rows[150]["reading_at"])
    assert get_reading_ids(table.read()) == list(range(150, 300))


def test_overflow_directories_are_compacted_at_limit(spark, warehouse_on, monkeypatch):
    monkeypatch.setattr("streetgauge.sources.table.FOLDERS_PER_WRITE", 0)
    monkeypatch.setattr("streetgauge.sources.table.MOST_STRAY_FOLDERS", 2)
    table = warehouse_on().table(READING)
    for reading_id in (1, 2, 3):
        table.append(make_df(spark, READING, [{"reading_id": reading_id}]))
    assert (get_reading_ids(table.read()), len(table.read().inputFiles())) == (
        [1, 2, 3],
        1,
    )


def test_batch_is_applied_exactly_once(spark, warehouse_on):
    table = warehouse_on().table(READING)
    for reading_id, batch in enumerate(
        [Batch("a", 0), Batch("a", 0), Batch("a", 1), Batch("a", 0), Batch("b", 0)]
    ):
        table.append(make_df(spark, READING, [{"reading_id": reading_id}]), batch)
    assert get_reading_ids(table.read()) == [0, 2, 4]
    assert get_reading_ids(table.read_batch(Batch("a", 1))) == [2]
    with pytest.raises(LookupError):
        table.read_batch(Batch("a", 0))


def test_batch_id_depends_on_content_not_row_order(spark):
    def make_batch(*reading_ids):
        return Batch.of(
            "job",
            make_df(
                spark,
                READING,
                [{"reading_id": reading_id} for reading_id in reading_ids],
            ),
        )

    assert make_batch(1, 2) == make_batch(2, 1)
    assert (
        len({make_batch(1, 2), make_batch(1, 3), make_batch(1, 2, 2), make_batch()})
        == 4
    )


def test_writes_are_atomic_and_readers_have_snapshot_isolation(spark, warehouse_on):
    warehouse = warehouse_on()
    table = warehouse.table(READING)
    table.append(make_df(spark, READING, [{}]))
    snapshot_df = table.read()
    with outage_at(READING.name):
        table.replace(make_df(spark, READING, [{"reading_id": 2}]))
    assert get_reading_ids(table.read()) == [1]

    table.replace(make_df(spark, READING, [{"reading_id": 3}]))
    assert (get_reading_ids(snapshot_df), get_reading_ids(table.read())) == ([1], [3])
    [current_file] = table.read().inputFiles()
    superseded_dirs = [path for path in warehouse.superseded_paths() if "day=" in path]
    assert len(superseded_dirs) == 2
    assert not any(partition_dir in current_file for partition_dir in superseded_dirs)


def test_stale_writer_fails_without_data_loss(spark, warehouse_on):
    warehouse = warehouse_on()
    stale_table = warehouse.table(READING)
    warehouse.table(READING).append(make_df(spark, READING, [{}]))
    with pytest.raises(FileExistsError, match="another writer"):
        stale_table.replace(make_df(spark, READING, [{"reading_id": 2}]))
    assert get_reading_ids(warehouse.read(READING)) == [1]


def test_merge_files_compacts_partition_and_preserves_rows(spark, warehouse_on):
    table = warehouse_on().table(READING)
    for reading_id in (1, 2):
        table.append(make_df(spark, READING, [{"reading_id": reading_id}]))
    table.merge_files(["2024-01-30"])
    assert (get_reading_ids(table.read()), len(table.read().inputFiles())) == (
        [1, 2],
        1,
    )


def test_upsert_rewrites_only_affected_partitions(spark, warehouse_on):
    table = warehouse_on().table(ALERT)
    table.append(
        make_df(
            spark,
            ALERT,
            [{"alert_raised_at": MONDAY}, {"notes": "old"}, {"notes": "other"}],
        )
    )
    monday_files = table.read(days=["2024-01-29"]).inputFiles()
    updates_df = make_df(
        spark,
        ALERT,
        [{"alert_id": 2, "trigger_value": 5}, {"alert_id": 4, "trigger_value": 5}],
    )
    table.upsert(
        updates_df,
        merge={
            "trigger_value": lambda existing, incoming: existing.trigger_value
            + incoming.trigger_value
        },
    )
    assert values(table.read(), "trigger_value", "notes", by="alert_id") == [
        (2, None),
        (7, None),
        (2, "other"),
        (5, None),
    ]
    assert table.read(days=["2024-01-29"]).inputFiles() == monday_files


def test_generated_ids_skip_existing_explicit_and_reserved_ids(
    spark, export, warehouse_on
):
    table = warehouse_on(export(sensor_reading=[{"reading_id": 40}])).table(READING)
    first_ids = get_reading_ids(table.with_new_ids(spark.range(100, numPartitions=7)))
    second_ids = get_reading_ids(
        table.with_new_ids(
            make_df(spark, READING, [{"reading_id": None}, {"reading_id": 900}])
        )
    )
    assert len(set(first_ids)) == 100
    assert 40 < first_ids[0] <= first_ids[-1] < second_ids[0] == 900 < second_ids[1]


def test_missing_directory_or_source_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse.open(spark, str(tmp_path / "typo"))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        Warehouse.open(spark, str(tmp_path)).read(SENSOR)


def test_create_raises_if_warehouse_exists(spark, warehouse_on):
    with pytest.raises(FileExistsError):
        Warehouse.create(spark, warehouse_on().root)


def test_appended_since_requires_append_only_changes(spark, export, warehouse_on):
    warehouse = warehouse_on(export(sensor_reading=[{"reading_at": TUESDAY}]))
    table = warehouse.table(READING)
    # The first compaction masks one day of the export; the second replaces a partition directory.
    for reading_id in (2, 3):
        previous_version = warehouse.table(READING)
        assert table.appended_since(previous_version) is None
        table.append(
            make_df(spark, READING, [{"reading_id": reading_id, "reading_at": TUESDAY}])
        )
        assert get_reading_ids(table.appended_since(previous_version)) == [reading_id]
        table.merge_files(["2024-01-30"])
        assert table.appended_since(previous_version) is None
