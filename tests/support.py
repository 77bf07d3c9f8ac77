"""Test data builders and helpers for comparing results."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable
from contextlib import contextmanager
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from streetgauge.sources.schemas import EXPORTED_TABLES, Layout
from streetgauge.sources.table import Table


def utc_timestamp(text: str) -> datetime:
    """Parse a UTC timestamp. The date defaults to 2024-01-30, the last day before the default report time."""
    return datetime.fromisoformat(
        text if "-" in text else f"2024-01-30 {text}"
    ).replace(tzinfo=UTC)


# Default values for columns that a test omits. A table's first column defaults to the row number.
_DEFAULTS = {
    "country": {"country_code": "AA", "country_name": "Aland"},
    "city": {
        "city_name": "Alby",
        "country_id": 1,
        "latitude": 0,
        "longitude": 0,
        "created_at": utc_timestamp("2023-01-01"),
    },
    "sensor_type": {"type_description": "", "unit": "u"},
    "alert_type": {"type_name": "ANOMALY_DETECTED", "severity": 3},
    "sensor": {
        "sensor_type_id": 1,
        "city_id": 1,
        "is_active": True,
        "created_at": utc_timestamp("2023-01-01"),
        "updated_at": utc_timestamp("2023-01-01"),
    },
    "sensor_reading": {
        "sensor_id": 1,
        "reading_value": 1,
        "reading_at": utc_timestamp("12:00"),
        "is_anomaly": False,
    },
    "alert": {
        "sensor_id": 1,
        "alert_type_id": 1,
        "trigger_value": 2,
        "threshold_value": 1,
        "alert_raised_at": utc_timestamp("12:00"),
        "is_resolved": False,
    },
    "sensor_events": {"event_at": utc_timestamp("12:00")},
    "queue_messages": {"enqueued_at": utc_timestamp("12:00")},
    "bulk_payloads": {"received_at": utc_timestamp("12:00")},
    "resolve_requests": {"requested_at": utc_timestamp("13:00")},
}

_MINIMAL_TABLES = {
    "country": [{}],
    "city": [{}],
    "sensor_type": [
        {"type_code": code} for code in ("AIR_QUALITY", "TRAFFIC", "NOISE")
    ],
    "alert_type": [{}],
    "sensor": [{}],
}


def make_arrow_table(spec: Layout, rows: Iterable[dict]) -> pa.Table:
    column_types, records = spec.types, []
    for row_number, row in enumerate(rows, 1):
        assert set(row) <= set(
            column_types
        ), f"{spec.name} has no column {set(row) - set(column_types)}"
        row = {
            next(iter(column_types)): row_number,
            **_DEFAULTS.get(spec.name, {}),
            **row,
        }
        if spec.name == "sensor":
            row.setdefault("sensor_code", f"S{row['sensor_id']}")
        decimal_columns = [
            name
            for name, value in row.items()
            if column_types[name].startswith("decimal") and value is not None
        ]
        records.append(
            row | {name: Decimal(str(row[name])) for name in decimal_columns}
        )
    return pa.Table.from_pylist(records, to_arrow_schema(StructType.fromDDL(spec.ddl)))


def make_df(spark: SparkSession, spec: Layout, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec, rows))


def write_export(folder: Path, **tables: list[dict]) -> str:
    """Write a Parquet export with the given rows. Defaults to one city with one active sensor, ``S1``."""
    for spec in EXPORTED_TABLES:
        rows = tables.pop(spec.name, _MINIMAL_TABLES.get(spec.name, []))
        pq.write_table(make_arrow_table(spec, rows), folder / f"{spec.name}.parquet")
    assert not tables, f"unknown tables {list(tables)}"
    return str(folder)


def write_stream_input(input_dir: Path, spec: Layout, rows: Iterable[dict]) -> str:
    """Add a Parquet file to the table's streaming source directory and return that directory."""
    folder = input_dir / f"{spec.name}.parquet"
    folder.mkdir(exist_ok=True)
    file_name = f"part-{len(list(folder.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(spec, rows), folder / f"_{file_name}")
    (folder / f"_{file_name}").rename(folder / file_name)
    return str(folder)


def make_hourly_readings(*values, start_hour: int = 1, **columns) -> list[dict]:
    """Build one reading per value, at hourly intervals."""
    return [
        {
            "reading_value": value,
            "reading_at": utc_timestamp(f"{hour:02d}:00"),
            **columns,
        }
        for hour, value in enumerate(values, start_hour)
    ]


def make_message(value, time: str = "12:00", code: str = "S1", **extra_fields) -> dict:
    return {
        "enqueued_at": utc_timestamp(time),
        "body": json.dumps({"sensor_code": code, "value": value, **extra_fields}),
    }


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str, by: str | None = None) -> list:
    """Collect one column as a list, or several as a list of tuples, optionally sorted by the ``by`` column."""
    rows = collect_records((df.orderBy(by) if by else df).select(*columns))
    return [
        tuple(row.values()) if len(columns) > 1 else row[columns[0]] for row in rows
    ]


def read_json_lines(folder: Path) -> list:
    """Read a JSON Lines export in file order, parsing floats as ``Decimal`` to preserve precision."""
    lines = [
        line
        for part in sorted(folder.glob("part-*"))
        for line in part.read_text("utf-8").splitlines()
    ]
    return [json.loads(line, parse_float=Decimal) for line in lines]


def run_sql(export_dir: str | Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for spec in EXPORTED_TABLES:
            connection.read_parquet(f"{export_dir}/{spec.name}.parquet").create_view(
                spec.name
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    df: DataFrame, expected: pa.Table, ignored_columns: Iterable[str] = ()
) -> None:
    """Assert that columns, types and rows match, ignoring row order and ``ignored_columns``. Floats use a tolerance."""
    actual = df.drop(*ignored_columns).toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


@contextmanager
def rows_moved(spark: SparkSession):
    """Count the rows Spark has ``read`` from and ``written`` to files within the block, using its event log.

    ``shuffled`` is the total number of shuffle records read, and ``largest_task`` is the maximum for a single task.
    """
    [event_log] = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    drain_listener_bus = spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty
    metrics = Counter()
    drain_listener_bus()
    start_offset = event_log.stat().st_size
    yield metrics
    drain_listener_bus()
    with event_log.open("rb") as events:
        events.seek(start_offset)
        for line in events:
            if line.startswith(b'{"Event":"SparkListenerTaskEnd"') and (
                task_metrics := json.loads(line).get("Task Metrics")
            ):
                metrics["read"] += task_metrics["Input Metrics"]["Records Read"]
                metrics["written"] += task_metrics["Output Metrics"]["Records Written"]
                shuffle_records = task_metrics["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                metrics["shuffled"] += shuffle_records
                metrics["largest_task"] = max(metrics["largest_task"], shuffle_records)


class InjectedFailure(Exception):
    """Raised by tests to simulate a failure."""


@contextmanager
def outage_at(
    layout_name: str,
    expected: type[Exception] = InjectedFailure,
    *,
    after_publishing: bool = False,
):
    """Fail the enclosed job after it writes files for the given table, by default before they are published."""
    original_publish = Table._publish

    def failing_publish(table: Table, version) -> None:
        current_version = table._version
        changes_rows = (
            version.writes_by_day,
            version.hidden_export_days,
            version.last_batches,
        ) != (
            current_version.writes_by_day,
            current_version.hidden_export_days,
            current_version.last_batches,
        )
        if table.layout.name == layout_name and changes_rows:
            if after_publishing:
                original_publish(table, version)
            raise InjectedFailure(layout_name)
        original_publish(table, version)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        expected, match=layout_name
    ):
        patch.setattr(Table, "_publish", failing_publish)
        yield
