"""Tests for upserts into the hourly and daily rollup tables."""

from datetime import date

from pyspark.sql.functions import lit

from streetgauge import examples
from streetgauge.examples import REPORT_TIME
from streetgauge.jobs import rollups
from streetgauge.sources.schemas import DAILY_SUMMARY, READING
from tests.support import (
    utc_timestamp,
    make_df,
    outage_at,
    collect_records,
    make_hourly_readings,
    values,
)


def test_refresh_filters_by_truncated_hour_city_and_type(spark, export):
    readings = [
        {"sensor_id": sensor, "reading_at": utc_timestamp(time)}
        for sensor in (1, 2, 3)
        for time in ("10:00", "11:00")
    ]
    data_dir = export(
        sensor=[{}, {"city_id": 2}, {"sensor_type_id": 2}], sensor_reading=readings
    )
    snapshots = rollups.refresh_hourly_snapshot(
        spark, data_dir, city_id=1, sensor_type_id=1, hour=utc_timestamp("10:37")
    )
    assert values(
        snapshots, "city_id", "sensor_type_id", "snapshot_hour", "reading_count"
    ) == [(1, 1, utc_timestamp("10:00"), 1)]


def test_hourly_upsert_preserves_ids_and_unaffected_rows(spark, export, warehouse_on):
    warehouse = warehouse_on(export(sensor_reading=make_hourly_readings(10, 20)))

    def refresh(**kwargs):
        return collect_records(
            rollups.refresh_hourly_snapshot(spark, warehouse.root, **kwargs).orderBy(
                "snapshot_hour"
            )
        )

    first_row, second_row = refresh(as_of=utc_timestamp("03:00"))
    assert (
        refresh(as_of=utc_timestamp("03:00"))
        == refresh(hour=utc_timestamp("09:00"))
        == [first_row, second_row]
    )

    warehouse.table(READING).append(
        make_df(spark, READING, make_hourly_readings(99, 30, 40, is_anomaly=True))
    )
    with outage_at("analytics_snapshot"):
        refresh()
    unchanged, updated, inserted = refresh(
        hour=utc_timestamp("02:00"), later_hours=True, as_of=utc_timestamp("04:00")
    )
    assert unchanged == first_row
    changes = {
        "avg_value": 25,
        "max_value": 30,
        "reading_count": 2,
        "alert_count": 1,
        "computed_at": utc_timestamp("04:00"),
    }
    assert updated == second_row | changes
    assert inserted["snapshot_id"] not in (
        first_row["snapshot_id"],
        second_row["snapshot_id"],
    )


def test_daily_upsert_defaults_to_yesterday_and_preserves_manual_score(
    spark, export, warehouse_on
):
    warehouse = warehouse_on(
        export(
            sensor_reading=[
                {"reading_at": utc_timestamp("2024-01-29")},
                {},
                {"reading_at": utc_timestamp("2024-01-31")},
            ]
        )
    )
    initial_summary = rollups.refresh_daily_summary(
        spark, warehouse.root, as_of=REPORT_TIME
    )
    [row] = collect_records(initial_summary)
    assert (row["summary_date"], row["health_score"]) == (date(2024, 1, 30), None)

    warehouse.table(DAILY_SUMMARY).replace(
        initial_summary.withColumn("health_score", lit(80))
    )
    warehouse.table(READING).append(make_df(spark, READING, [{"reading_id": 9}]))
    assert collect_records(
        rollups.refresh_daily_summary(spark, warehouse.root, as_of=REPORT_TIME)
    ) == [row | {"total_readings": 2, "health_score": 80}]


def test_backfill_covers_city_type_pairs_with_active_sensors_and_is_idempotent(
    spark, export, warehouse_on
):
    sensors = [{}, {"is_active": False}, {"is_active": False, "sensor_type_id": 2}]
    times = ["00:59:59", "01:00", "2024-01-31 00:59:59", "2024-01-31 01:00"]
    readings = [
        {"sensor_id": sensor, "reading_at": utc_timestamp(time)}
        for sensor in (2, 3)
        for time in times
    ]
    warehouse = warehouse_on(export(sensor=sensors, sensor_reading=readings))
    for _ in range(2):
        snapshots = examples.backfill_snapshots(spark, warehouse.root)
        assert values(
            snapshots, "sensor_type_id", "snapshot_hour", by="snapshot_hour"
        ) == [
            (1, utc_timestamp("01:00")),
            (1, utc_timestamp("2024-01-31")),
        ]
