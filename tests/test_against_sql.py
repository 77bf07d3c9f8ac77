"""Check each job that has a reference query in ``jobs/sql`` against DuckDB's result for that query."""

from importlib import resources

import pytest

from streetgauge import examples
from streetgauge.cli import discover_jobs
from streetgauge.jobs import sql
from streetgauge.sources.schemas import EXPORTED_TABLES
from tests.support import assert_same_rows, run_sql, write_export

JOBS = {name: getattr(examples, name, job) for name, job in discover_jobs().items()}
STATEMENTS = {
    name: name
    for name in JOBS
    if resources.files(sql).joinpath(f"{name}.sql").is_file()
}
STATEMENTS["stream_hourly_snapshot"] = "hourly_snapshot"

# These columns have more than one valid value and are covered by other tests.
IGNORED_COLUMNS = {
    "ingest_readings": ["reading_id"],
    "sensor_status_lookup": ["json_line"],
    "city_sensors_json": ["city_json"],
    "city_sensors_json_parts": ["part_json"],
    "register_sensors": ["sensor_id"],
}

# These jobs run actions while building their query plan, so they are at risk of failing on empty input.
EAGER_JOBS = [
    "bronze_to_gold",
    "load_warehouse",
    "register_sensors",
    "archive_cold_events",
    "readings_page",
    "sensor_performance",
    "search_sensors",
    "implausible_reading_alerts",
    "alert_incidents",
    "anomaly_corroboration",
    "stream_offline_alerts",
    "stream_city_health",
]


def assert_job_matches_sql(
    spark, name: str, export_dir: str, *, expect_rows: bool
) -> None:
    expected = run_sql(export_dir, sql.load_statement(STATEMENTS[name]))
    assert (expected.num_rows > 0) == expect_rows
    assert_same_rows(
        JOBS[name](spark, export_dir), expected, IGNORED_COLUMNS.get(name, ())
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_sql_on_sample_export(spark, sample_data, name):
    assert_job_matches_sql(spark, name, str(sample_data / "sf0.01"), expect_rows=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_sql_on_edge_cases(spark, awkward_export, as_if_large, name):
    assert_job_matches_sql(spark, name, awkward_export, expect_rows=True)


@pytest.mark.parametrize("name", EAGER_JOBS)
def test_job_matches_sql_on_empty_tables(spark, tmp_path, name):
    assert_job_matches_sql(
        spark,
        name,
        write_export(tmp_path, **{spec.name: [] for spec in EXPORTED_TABLES}),
        expect_rows=False,
    )
