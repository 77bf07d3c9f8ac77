"""A day-partitioned Parquet table with atomic, idempotent writes.

Plain Parquet has no MERGE, and overwriting a directory loses data if the job fails midway. Each write therefore
goes to a new directory and is committed by a small version file that lists the current directories for each day.
A write is invisible until that file exists, and it never affects reads in progress.

A day needs enough rows to get its own partition. Outlier dates from faulty device clocks share one overflow
partition, which keeps the partition count bounded. Reads and writes by day still include those rows.

Concurrency is optimistic: if two writers start from the same version, the second commit fails and can be retried.
A table never deletes files: see ``Table.superseded_paths``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Mapping
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
    xxhash64,
)

from streetgauge.functions.clock import timestamp_lit, to_utc, utc_date
from streetgauge.plans.staging import materialize
from streetgauge.sources.files import Folder
from streetgauge.sources.schemas import Layout

# A day gets its own partition if it is among a write's largest and meets the share threshold, or meets the row threshold.
FOLDERS_PER_WRITE = 45
PARTITION_SHARE_THRESHOLD = 0.005
PARTITION_ROW_THRESHOLD = 100_000
# Every read scans the overflow partition, so it is compacted once it spans this many directories.
MOST_STRAY_FOLDERS = 16

# The partition for outlier dates. In a list of days it selects all rows that are not in a dedicated day partition.
_OVERFLOW_PARTITION = "other"
_UNDATED_PARTITION = "all"
_VERSION_FILE_GLOB = "version-*.json"
_MAX_LISTED_DAYS = 100
_MAX_PARTITION_DIRS = 20_000
# Filtered reads skip whole Parquet pages, and a default-size page would span hundreds of sensors.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 1000}


@dataclass(frozen=True)
class Batch:
    """An idempotency key for a unit of input. Batch numbers must increase within each source."""

    source: str
    number: int = 0

    @classmethod
    def of(cls, job_name: str, *inputs: DataFrame) -> Batch:
        """Create a batch identified by an order-independent fingerprint of the input rows."""
        fingerprints = [
            df.agg(
                F.count("*"), F.sum(xxhash64(*df.columns).cast("decimal(19,0)"))
            ).first()
            for df in inputs
        ]
        return cls(
            ":".join(
                [job_name, *[f"{count}/{checksum}" for count, checksum in fingerprints]]
            )
        )


@dataclass
class _TableVersion:
    number: int = 0
    columns: list[str] = field(default_factory=list)
    writes_by_day: dict[str, list[str]] = field(default_factory=dict)
    shows_export: bool = True
    hidden_export_days: list[str] = field(default_factory=list)
    last_batches: dict[str, dict] = field(default_factory=dict)
    last_id: int | None = None

    @property
    def folders(self) -> set[str]:
        return {
            f"{write_dir}/day={day}"
            for day, write_dirs in self.writes_by_day.items()
            for write_dir in write_dirs
        }


class Table:
    """A snapshot of a table as of when it was opened, plus any writes made through this instance.

    If ``export`` is given, that read-only Parquet dataset provides the initial rows. A spec without columns
    uses the schema of the table's last write.
    """

    def __init__(
        self, spark: SparkSession, spec: Layout, root: str, export: str | None = None
    ):
        self.spark = spark
        self._folder = Folder(spark, root)
        self._export = export
        latest_version_file = self._folder.last_name(_VERSION_FILE_GLOB)
        self._version = (
            _TableVersion(**self._folder.read_json(latest_version_file))
            if latest_version_file
            else _TableVersion()
        )
        self.layout = (
            spec if spec.columns else Layout(spec.name, tuple(self._version.columns))
        )

    @property
    def version(self) -> int:
        """The version number, incremented on every commit."""
        return self._version.number

    def read(
        self,
        *,
        since: datetime | None = None,
        until: datetime | None = None,
        days: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally filtered to ``[since, until)`` and to the given days.

        Partitions for other days are pruned, and the time bounds are pushed down to the scan.
        """
        version = self._version
        partition_days = [
            day
            for day in version.writes_by_day
            if day != _OVERFLOW_PARTITION
            and (days is None or day in days)
            and (since is None or day >= to_utc(since).date().isoformat())
            and (until is None or day <= to_utc(until).date().isoformat())
        ]
        scans = (
            [self._scan_days([_OVERFLOW_PARTITION])]
            if _OVERFLOW_PARTITION in version.writes_by_day
            else []
        )
        if self._export and version.shows_export:
            scans.append(
                self._scan(self._export).filter(
                    ~self._on_days(version.hidden_export_days)
                )
            )
        if days is not None and _OVERFLOW_PARTITION not in days:
            scans = [scan.filter(self._on_days(days)) for scan in scans]
        if partition_days:
            scans.append(self._scan_days(partition_days))

        df = reduce(DataFrame.union, scans) if scans else self.layout.empty(self.spark)
        if since is not None:
            df = df.filter(col(self.layout.day_column) >= timestamp_lit(since))
        if until is not None:
            df = df.filter(col(self.layout.day_column) < timestamp_lit(until))
        return df

    def read_batch(self, batch: Batch) -> DataFrame:
        """Read the rows written for ``batch``, which must be the latest batch of its source."""
        last_batch = self._version.last_batches.get(batch.source)
        if last_batch is None or last_batch["number"] != batch.number:
            raise LookupError(
                f"{batch} is not the latest batch of its source in {self.layout.name}."
            )
        return self.layout.conform(
            self._scan(f"{self._folder.path}/{last_batch['write']}")
        )

    def appended_since(self, earlier: Table) -> DataFrame | None:
        """Return the rows appended since an ``earlier`` snapshot, or None if there are none or any were replaced."""
        old, new = earlier._version, self._version
        same_export = (old.shows_export, old.hidden_export_days) == (
            new.shows_export,
            new.hidden_export_days,
        )
        if not (same_export and old.folders < new.folders):
            return None
        return self._scan(
            *[
                f"{self._folder.path}/{name}"
                for name in sorted(new.folders - old.folders)
            ]
        )

    def has(self, batch: Batch | None) -> bool:
        return batch is not None and batch.number < self.next_batch(batch.source).number

    def next_batch(self, source: str) -> Batch:
        last_batch = self._version.last_batches.get(source)
        return Batch(source, last_batch["number"] + 1 if last_batch else 0)

    def days_of(self, df: DataFrame, day: Column | None = None) -> list[str] | None:
        """Return the ``days`` argument that covers ``df``, or None if the table is not partitioned by day.

        If there are too many dates to list, return only those with a partition, plus the overflow partition.
        """
        if not self.layout.day_column:
            return None
        days = (
            df.select((self._day() if day is None else day).alias("day"))
            .distinct()
            .selectExpr("string(day)")
        )
        collected_days = [
            row.day for row in days.orderBy("day").take(_MAX_LISTED_DAYS + 1)
        ]
        if len(collected_days) <= _MAX_LISTED_DAYS:
            return collected_days
        return [
            *(
                row.day
                for row in days.filter(
                    days.day.isin(*self._version.writes_by_day)
                ).collect()
            ),
            _OVERFLOW_PARTITION,
        ]

    def scattered_days(self, min_writes: int) -> list[str]:
        """Return the days that are fragmented across at least ``min_writes`` directories."""
        return [
            day
            for day, write_dirs in self._version.writes_by_day.items()
            if len(write_dirs) >= min_writes
        ]

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append the rows as is. If the table generates ids, pass the rows through ``with_new_ids`` first."""
        self.replace(df, batch, days=[])

    def replace(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        *,
        days: Collection[str] | None = None,
    ) -> None:
        """Atomically overwrite the given days, or the whole table, with ``df``. No-op for a committed batch.

        Unless the table is partitioned by arrival time, the dates in ``df`` are scanned once before the write.
        """
        if self.has(batch):
            return
        version = deepcopy(self._version)
        df = self.layout.conform(df)
        replaced_days = list(days) if days and _OVERFLOW_PARTITION not in days else []
        if (
            days is not None
            and _OVERFLOW_PARTITION not in days
            and self._must_rewrite_strays(replaced_days)
        ):
            df = df.union(
                self._scan_days([_OVERFLOW_PARTITION]).filter(
                    ~self._on_days(replaced_days)
                )
            )
            del version.writes_by_day[_OVERFLOW_PARTITION]
        write_dir = f"write-{uuid.uuid4().hex}"
        options = _SMALL_PAGE_OPTIONS if self.layout.sorted_by else {}
        self._filed(df, replaced_days).write.options(**options).partitionBy(
            "day"
        ).parquet(f"{self._folder.path}/{write_dir}")

        version.columns = list(self.layout.columns)
        if days is None:
            version.writes_by_day = {}
        if days is None or _OVERFLOW_PARTITION in days:
            version.shows_export, version.hidden_export_days = False, []
        for day in days or []:
            version.writes_by_day.pop(day, None)
            if (
                self._export
                and version.shows_export
                and day not in version.hidden_export_days
            ):
                version.hidden_export_days.append(day)
        for partition_dir in self._folder.names(f"{write_dir}/day=*"):
            version.writes_by_day.setdefault(
                partition_dir.removeprefix("day="), []
            ).append(write_dir)
        if batch:
            version.last_batches[batch.source] = {
                "number": batch.number,
                "write": write_dir,
            }
        self._publish(version)

    def upsert(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        merge: Mapping[str, Callable[[Column, Column], Column]] | None = None,
    ) -> None:
        """Insert rows with new keys and update matching rows, rewriting only the affected days.

        An update takes the incoming value unless ``merge`` has a function for the column, which receives the
        existing and incoming rows as structs. ``df`` must be unique by key and cheap to evaluate twice.
        """
        days = [] if self.has(batch) else self.days_of(df)
        if days == []:
            return
        key_columns = list(self.layout.key)
        column_names = list(self.layout.types)
        existing = self.read(days=days).select(
            *key_columns, struct(*column_names).alias("stored")
        )
        incoming = self.layout.conform(df).select(
            *key_columns, struct(*column_names).alias("fresh")
        )
        old, new = col("stored"), col("fresh")
        is_matched = old.isNotNull() & new.isNotNull()
        latest = coalesce(new, old)
        merged_columns = {
            name: latest[name] for name in column_names if name not in key_columns
        }
        for name, merge_fn in (merge or {}).items():
            merged_columns[name] = when(is_matched, merge_fn(old, new)).otherwise(
                latest[name]
            )
        self.replace(
            existing.join(incoming, key_columns, "full").withColumns(merged_columns),
            batch,
            days=days,
        )

    def with_new_ids(self, df: DataFrame, above: int = 0) -> DataFrame:
        """Materialize ``df`` and fill in missing ids with values greater than ``above`` and every id used so far.

        Each Spark partition numbers its own rows and the sequences are interleaved, so ids are unique without
        a global sort. As with a database sequence, ids may have gaps.
        """
        id_column = self.layout.id_column
        if id_column not in df.columns:
            df = df.withColumn(id_column, lit(None).cast("long"))
        staged = materialize(df.withColumn("_slot", monotonically_increasing_id()))
        partition_id = shiftright("_slot", 33)
        row_index = col("_slot") % 2**33
        num_partitions, max_partition_rows, max_input_id = staged.agg(
            F.max(partition_id) + 1, F.max(row_index) + 1, F.max(id_column)
        ).first()
        if num_partitions is None:
            return staged.drop("_slot")

        version = deepcopy(self._version)
        if version.last_id is None:
            version.last_id = self.read().agg(F.max(id_column)).first()[0] or 0
        first_id = max(version.last_id, max_input_id or 0, above) + 1
        version.last_id = first_id + num_partitions * max_partition_rows - 1
        self._publish(version)
        return staged.withColumn(
            id_column,
            coalesce(id_column, first_id + row_index * num_partitions + partition_id),
        ).drop("_slot")

    def merge_files(self, days: Collection[str]) -> None:
        """Compact the given days into one directory each. Streams write one directory per micro-batch."""
        self.replace(self.read(days=days), days=days)

    def superseded_paths(self) -> list[str]:
        """List unreferenced paths: replaced or expired partitions, uncommitted writes and old version files.

        They can be deleted once no job is writing to the table, waiting to be rerun, or reading an older version.
        """
        unreferenced_dirs = [
            f"{write_dir}/{partition_dir}"
            for write_dir in self._folder.names("write-*")
            for partition_dir in self._folder.names(f"{write_dir}/day=*")
            if write_dir
            not in self._version.writes_by_day.get(
                partition_dir.removeprefix("day="), []
            )
        ]
        return [
            f"{self._folder.path}/{name}"
            for name in unreferenced_dirs + self._folder.names(_VERSION_FILE_GLOB)[:-1]
        ]

    def _must_rewrite_strays(self, replaced_days: list[str]) -> bool:
        num_overflow_dirs = len(
            self._version.writes_by_day.get(_OVERFLOW_PARTITION, [])
        )
        if not replaced_days or not 0 < num_overflow_dirs < MOST_STRAY_FOLDERS:
            return num_overflow_dirs >= MOST_STRAY_FOLDERS
        return (
            not self._scan_days([_OVERFLOW_PARTITION])
            .filter(self._on_days(replaced_days))
            .isEmpty()
        )

    def _filed(self, df: DataFrame, replaced_days: list[str]) -> DataFrame:
        """Add the ``day`` partition column, then rebalance and sort for writing where needed."""
        if not self.layout.day_column:
            return df.withColumn("day", lit(_UNDATED_PARTITION))
        if self.layout.filed_on_arrival:
            return df.withColumn("day", self._day())

        day = self._day().cast("string")
        new_days = (
            replaced_days
            if 0 < len(replaced_days) <= FOLDERS_PER_WRITE
            else _select_partition_days(df, self._day())
        )
        partitioned = df.withColumn(
            "day",
            when(day.isin(*new_days, *self._version.writes_by_day), day).otherwise(
                _OVERFLOW_PARTITION
            ),
        )
        # Rebalancing keeps the file count per day low while still splitting a large day across tasks.
        return partitioned.hint("rebalance", "day").sortWithinPartitions(
            "day", *self.layout.sorted_by
        )

    def _day(self) -> Column:
        column = self.layout.day_column
        return col(column) if self.layout.types[column] == "date" else utc_date(column)

    def _on_days(self, days: Collection[str]) -> Column:
        """Build a day predicate for export and overflow rows. Plain time ranges let Parquet skip row groups."""
        if (
            len(days) > _MAX_LISTED_DAYS
            or self.layout.types.get(self.layout.day_column) == "date"
        ):
            return self._day().cast("string").isin(*days)
        range_template = "{0} BETWEEN TIMESTAMP_LTZ '{1}T00:00:00Z' AND TIMESTAMP_LTZ '{1}T23:59:59.999999Z'"
        return expr(
            " OR ".join(
                range_template.format(self.layout.day_column, day) for day in days
            )
            or "false"
        )

    def _scan_days(self, days: Collection[str]) -> DataFrame:
        writes_by_day = self._version.writes_by_day
        return self._scan(
            *[
                f"{self._folder.path}/{write_dir}/day={day}"
                for day in days
                for write_dir in writes_by_day[day]
            ]
        )

    def _scan(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(self.layout.ddl).parquet(*paths)

    def _publish(self, version: _TableVersion) -> None:
        version.number += 1
        self._folder.publish_json(
            _VERSION_FILE_GLOB.replace("*", f"{version.number:012d}"), asdict(version)
        )
        self._version = version


def _select_partition_days(df: DataFrame, day: Column) -> list[str]:
    day_counts = df.groupBy(day.alias("day")).count().selectExpr("string(day)", "count")
    largest_days = day_counts.orderBy(desc("count"), desc("day")).take(
        _MAX_PARTITION_DIRS
    )
    min_rows = PARTITION_SHARE_THRESHOLD * sum(count for _, count in largest_days)
    return [
        partition_day
        for rank, (partition_day, count) in enumerate(largest_days)
        if count >= PARTITION_ROW_THRESHOLD
        or (rank < FOLDERS_PER_WRITE and count >= min_rows)
    ]
