"""Access to the tables that a job reads and writes."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest

from streetgauge.plans.staging import new_scratch_path
from streetgauge.sources.changes import get_current_state
from streetgauge.sources.files import Folder
from streetgauge.sources.schemas import EXPORTED_TABLES, SENSOR, SENSOR_TOUCH, Layout
from streetgauge.sources.table import Table

_METADATA_FILE = "warehouse.json"


class Warehouse:
    """A collection of tables under one root directory, optionally layered over an export.

    An export is a read-only directory with one ``<table>.parquet`` per source table. It is read in place,
    so bootstrapping from years of history copies no data.
    """

    def __init__(self, spark: SparkSession, root: str, exports: Mapping[str, str]):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.exports = dict(exports)

    @classmethod
    def create(
        cls, spark: SparkSession, root: str, export_dir: str | None = None
    ) -> Warehouse:
        """Create a persistent warehouse at ``root``, either empty or backed by the tables in ``export_dir``."""
        exports = {}
        if export_dir is not None:
            export_folder = _require_folder(spark, export_dir)
            table_names = [
                spec.name
                for spec in EXPORTED_TABLES
                if export_folder.exists(f"{spec.name}.parquet")
            ]
            exports = {
                name: export_folder.absolute(f"{name}.parquet") for name in table_names
            }
        Folder(spark, root).publish_json(_METADATA_FILE, {"exports": exports})
        return cls(spark, root, exports)

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> Warehouse:
        """Open a warehouse or a standalone export.

        An export is never modified. Writes go to a new warehouse in the shared scratch directory, which
        makes any job on an export a dry run.
        """
        folder = _require_folder(spark, data_dir)
        if folder.exists(_METADATA_FILE):
            return cls(spark, data_dir, folder.read_json(_METADATA_FILE)["exports"])
        exports = {
            spec.name: f"{folder.path}/{spec.name}.parquet" for spec in EXPORTED_TABLES
        }
        return cls(spark, new_scratch_path(spark, "warehouse"), exports)

    def reopenable_root(self) -> str:
        """Return the root, writing metadata if missing so other jobs can open this warehouse, even in a dry run."""
        folder = Folder(self.spark, self.root)
        if not folder.exists(_METADATA_FILE):
            folder.publish_json(_METADATA_FILE, {"exports": self.exports})
        return self.root

    def table(self, spec: Layout) -> Table:
        return Table(
            self.spark,
            spec,
            f"{self.root}/tables/{spec.name}",
            self.exports.get(spec.name),
        )

    def can_read(self, spec: Layout) -> bool:
        """Return True unless the table is missing from a standalone export."""
        return (
            spec.name not in self.exports
            or Folder(self.spark, self.exports[spec.name]).exists()
        )

    def read(self, spec: Layout, **time_filters) -> DataFrame:
        """Read a table with ``Table.read``, advancing each sensor's ``updated_at`` to its last reading.

        Catalyst eliminates that join from the many plans that do not use the column.
        """
        df = self.table(spec).read(**time_filters)
        if spec != SENSOR or not (activity_table := self.table(SENSOR_TOUCH)).version:
            return df
        joined = df.join(
            get_current_state(activity_table.read(), SENSOR_TOUCH), "sensor_id", "left"
        )
        return joined.withColumn(
            "updated_at", greatest("updated_at", "touched_at")
        ).drop("touched_at")

    def pending(self, spec: Layout, source_path: str | None = None) -> DataFrame:
        """Read pending input from the Parquet at ``source_path`` if given, otherwise from the table for ``spec``."""
        return (
            self.spark.read.schema(spec.ddl).parquet(source_path)
            if source_path
            else self.read(spec)
        )

    def publish(self, name: str, report: DataFrame) -> None:
        """Write a report to the gold table ``name``, overwriting the previous version."""
        columns = tuple(f"{column} {data_type}" for column, data_type in report.dtypes)
        self.table(Layout(f"gold_{name}", columns)).replace(report)

    def published(self, name: str) -> DataFrame:
        table = self.table(Layout(f"gold_{name}"))
        if not table.layout.columns:
            raise LookupError(f"No report called {name} has been published.")
        return table.read()

    def superseded_paths(self) -> list[str]:
        """Return ``Table.superseded_paths`` for every table that has been written to."""
        table_names = Folder(self.spark, f"{self.root}/tables").names("*")
        return [
            path
            for name in table_names
            for path in self.table(Layout(name)).superseded_paths()
        ]

    def stream_path(self, name: str) -> str:
        """Return a stream's checkpoint location. It is stored with the tables because both track the same batch ids."""
        return f"{self.root}/streams/{name}"

    def new_report_path(self, name: str) -> str:
        return f"{self.root}/reports/{name}/{uuid.uuid4().hex}"


def _require_folder(spark: SparkSession, path: str) -> Folder:
    folder = Folder(spark, path)
    if not folder.exists():
        raise FileNotFoundError(f"There is no folder at {path}.")
    return folder
