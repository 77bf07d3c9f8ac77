"""Tests for loading and querying the nested document collections."""

import json

import pytest

from streetgauge import examples
from streetgauge.functions.clock import ISO_TIMESTAMP_OPTIONS
from streetgauge.sources.documents import load_documents
from streetgauge.sources.schemas import EVENT, REGISTRY
from streetgauge.sources.warehouse import Warehouse
from tests.support import utc_timestamp, collect_records, values


@pytest.mark.parametrize("layout", [REGISTRY, EVENT], ids=lambda spec: spec.name)
def test_documents_round_trip_through_json(
    spark, awkward_export, sample_data, warehouse_on, tmp_path, layout
):
    edge_cases_df, sample_df = (
        Warehouse.open(spark, str(export_dir)).read(layout)
        for export_dir in (awkward_export, sample_data / "sf0.001")
    )
    original_df = edge_cases_df.union(sample_df)
    path = str(tmp_path / "json")
    warehouse = warehouse_on()
    original_df.write.options(**ISO_TIMESTAMP_OPTIONS).json(path)
    for _ in range(2):
        load_documents(warehouse, path, layout)
    assert sorted(map(repr, collect_records(warehouse.read(layout)))) == sorted(
        map(repr, collect_records(original_df))
    )


def test_hourly_event_means_round_half_to_even_and_ignore_non_finite_values(
    spark, export
):
    cases = {
        "a": ([0.125], 0.12),
        "b": ([2.675], 2.68),
        "c": ([0.1, 0.15, None, float("nan"), float("inf")], 0.12),
        "d": ([0.125] * 200 + [0.12500000000000003], 0.13),
        "e": ([1e300, 0.0], 5e299),
        "f": ([float("-inf")], None),
    }
    events = [
        {"metadata": {"city": city}, "event_value": value}
        for city, (event_values, _) in cases.items()
        for value in event_values
    ]
    means = values(
        examples.event_hourly_stats(spark, export(sensor_events=events)), "avg_value"
    )
    assert means == [expected_mean for _, expected_mean in cases.values()]


@pytest.mark.parametrize(
    ("job", "columns", "descending"),
    [
        (examples.filter_events, ["event_at"], True),
        (examples.search_sensors, ["score"], True),
        (examples.sensors_near, ["distance_km"], False),
    ],
)
def test_results_have_expected_sort_order(
    spark, awkward_export, job, columns, descending
):
    sort_keys = [
        [(row[name] is not None, row[name]) for name in columns]
        for row in collect_records(job(spark, awkward_export))
    ]
    assert len(sort_keys) > 2
    assert sort_keys == sorted(sort_keys, reverse=descending)
