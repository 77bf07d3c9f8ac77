"""Tests that approximate reports stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from streetgauge.jobs import reports
from streetgauge.jobs.sql import load_statement
from streetgauge.operators.sketches import find_heavy_hitters
from tests.support import utc_timestamp, collect_records, run_sql, values


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_percentiles_are_observed_values_within_one_percent_rank_error(
    spark, sample_data, awkward_export, data
):
    export_dir = sample_data / "sf0.1" if data == "sample" else awkward_export
    sorted_groups = run_sql(export_dir, load_statement("sorted_values_per_pair"))[
        "group_values"
    ].to_pylist()
    estimates = collect_records(
        reports.approx_value_percentiles(spark, str(export_dir)).orderBy(
            "city_id", "sensor_type_id"
        )
    )
    for row, group in zip(estimates, sorted_groups, strict=True):
        assert row["reading_count"] == len(group)
        for percentile in (50, 95, 99):
            lower_rank = bisect_left(group, row[f"p{percentile}"])
            upper_rank = bisect_right(group, row[f"p{percentile}"])
            assert lower_rank < upper_rank
            assert lower_rank <= (percentile + 1) / 100 * len(group) and upper_rank >= (
                percentile - 1
            ) / 100 * len(group)


def test_percentile_preserves_full_decimal_precision(spark, export):
    result_df = reports.approx_value_percentiles(
        spark, export(sensor_reading=[{"reading_value": "-99999999999999.9999"}])
    )
    assert [str(value) for value in values(result_df, "p99")] == [
        "-99999999999999.9999"
    ]


def test_distinct_sensor_estimates_are_within_five_percent(spark, export):
    sensors = [{}] * 12_000
    sensor_ids_by_day = {1: range(1, 9_001), 7: range(6_001, 12_001), 8: range(1, 11)}
    readings = [
        {
            "sensor_id": sensor_id,
            "reading_at": utc_timestamp(f"2024-01-0{day}"),
        }
        for day, sensor_ids in sensor_ids_by_day.items()
        for sensor_id in sensor_ids
    ]
    result_df = reports.approx_reporting_sensors(
        spark, export(sensor=sensors, sensor_reading=readings)
    )
    rows = values(
        result_df, "reading_count", "sensors_day", "sensors_week", by="report_date"
    )
    for (reading_count, approx_daily, approx_weekly), (
        exact_daily,
        exact_weekly,
    ) in zip(rows, [(9_000, 9_000), (6_000, 12_000), (10, 6_010)], strict=True):
        assert reading_count == exact_daily
        assert (
            abs(approx_daily - exact_daily) <= 0.05 * exact_daily
            and abs(approx_weekly - exact_weekly) <= 0.05 * exact_weekly
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    code_expr = "CASE WHEN id % 3 = 0 THEN 'flood' WHEN id % 300 IN (1, 2, 4) THEN 'edge' WHEN id % 150 = 5 THEN 'low' END"
    events_df = spark.range(300_000).selectExpr(
        "timestamp_seconds(0) AS event_at",
        f"named_struct('sensor_code', coalesce({code_expr}, string(id))) AS metadata",
    )
    estimated_counts = dict(
        values(find_heavy_hitters(events_df), "sensor_code", "estimated_count")
    )
    assert estimated_counts == pytest.approx({"flood": 100_000, "edge": 3_000}, abs=600)
