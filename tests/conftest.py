from __future__ import annotations

import os
from pathlib import Path

import pytest

from streetgauge.session import build_session
from streetgauge.sources.warehouse import Warehouse
from tests.awkward import make_edge_case_tables
from tests.support import write_export

_UNLOGGED_EVENTS = [
    *[
        f"SparkListener{name}"
        for name in ("TaskStart", "JobStart", "StageSubmitted", "StageCompleted")
    ],
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Djdk.lang.Process.launchMechanism=VFORK",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Some tests read row counts from the event log. Exclude query plans, which would dominate its size.
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.includeTaskMetricsAccumulators": "false",
            "spark.eventLog.excludedPatterns": ",".join(_UNLOGGED_EVENTS),
            # Hour and date boundaries differ from UTC in this zone, exposing any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """The folder that holds the sample exports sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_export(spark, tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture
def export(spark, tmp_path_factory):
    """Return a factory that writes an export from the given rows for each table. See ``support.write_export``."""
    return lambda **tables: write_export(tmp_path_factory.mktemp("export"), **tables)


@pytest.fixture
def warehouse_on(spark, tmp_path_factory):
    """Return a factory that creates a persistent warehouse, optionally backed by an export."""
    return lambda export_dir=None: Warehouse.create(
        spark, str(tmp_path_factory.mktemp("warehouse")), export_dir
    )


@pytest.fixture
def as_if_large(configure):
    """Force large-data code paths on small test data: disable broadcast joins and split hot keys into blocks."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1b")
    configure("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
