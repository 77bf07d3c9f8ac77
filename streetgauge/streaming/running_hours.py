"""Incremental hourly state that lets streaming ingest avoid rescanning a day of readings for every micro-batch."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit

from streetgauge.functions import moments
from streetgauge.functions.clock import (
    HOUR,
    from_micros,
    hour_start,
    micros,
    time_bucket_index,
    time_bucket_start,
)
from streetgauge.operators.anomalies import (
    BASELINE_WINDOW,
    ReadingBounds,
    flag_anomalies,
    aggregate_baseline_sums,
)
from streetgauge.operators.ingest import score_against_stored
from streetgauge.operators.rollups import (
    increment_snapshots,
    build_hourly_snapshots,
    upsert_snapshots,
)
from streetgauge.plans.pushdown import build_range_predicate
from streetgauge.plans.staging import materialize
from streetgauge.sources.files import Folder
from streetgauge.sources.schemas import READING, SENSOR, SNAPSHOT, Layout
from streetgauge.sources.table import Batch
from streetgauge.sources.warehouse import Warehouse

_SUM_TYPES = ("bigint", "decimal(38,0)", "decimal(38,0)", "bigint")
SENSOR_HOUR = Layout(
    "sensor_hour_sums",
    (
        "sensor_id bigint",
        "hour timestamp",
        *map(" ".join, zip(moments.SUM_COLUMNS, _SUM_TYPES, strict=True)),
    ),
    day_column="hour",
    sorted_by=("sensor_id",),
)
# Raw readings for the edge hours, in which a batch's baseline windows start and end.
EDGE_READING = Layout("edge_hour_readings", READING.columns[:4])

_BASELINE_HOURS = BASELINE_WINDOW // HOUR


@dataclass
class _CachedHours:
    """Epoch hours fully covered by ``SENSOR_HOUR``, ``EDGE_READING`` and the snapshots, respectively."""

    summed: list[int] = field(default_factory=list)
    edges: list[int] = field(default_factory=list)
    counted: list[int] = field(default_factory=list)


class IncrementalHourlyState:
    """Scores a micro-batch and updates the snapshots. Only the first batch of each hour scans the reading table.

    Create a new instance before each batch. A manifest keyed by the reading table's version records which cached
    readings and aggregates are valid. If another job has since written readings, or the previous batch failed partway,
    the current version has no manifest and they are recomputed.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._notes = Folder(warehouse.spark, warehouse.stream_path("running_hours"))
        manifest_name = self._note_name()
        self._known = (
            _CachedHours(**self._notes.read_json(manifest_name))
            if self._notes.exists(manifest_name)
            else _CachedHours()
        )
        self._extent: ReadingBounds | None = None

    def score(self, accepted: DataFrame) -> DataFrame:
        """Run ``flag_anomalies``, using pre-aggregated sums for the full hours shared by all baseline windows."""
        bounds = self._extent = ReadingBounds.of(accepted)
        batch_hours = _hours_spanned(bounds)
        shared_hours = range(batch_hours.stop - _BASELINE_HOURS, batch_hours.start)
        if not (batch_hours and shared_hours):
            return score_against_stored(self._warehouse, accepted, bounds)
        edge_hours = [
            *range(batch_hours.start - _BASELINE_HOURS, shared_hours.start),
            *batch_hours,
        ]
        sensor_predicate = build_range_predicate(bounds.sensor_days, "sensor_id")
        sums = self._sums(shared_hours).filter(sensor_predicate)
        history = self._edge_readings(edge_hours).filter(sensor_predicate)
        return flag_anomalies(accepted, history, summed_history=sums, extent=bounds)

    def add(self, accepted: DataFrame, as_of: datetime, batch: Batch) -> None:
        """Update the snapshots and cache with newly stored readings, then publish the manifest for the next batch."""
        # A batch recovered from the log after a failure skips score(), so its bounds are not set.
        bounds = self._extent or ReadingBounds.of(accepted)
        warehouse = self._warehouse
        cached_hours = self._known
        batch_hours = _hours_spanned(bounds)
        sensors = warehouse.read(SENSOR)
        reading_table = warehouse.table(READING)
        if len(batch_hours) <= len(cached_hours.counted) and set(batch_hours) <= set(
            cached_hours.counted
        ):
            increment_snapshots(
                warehouse, build_hourly_snapshots(accepted, sensors), as_of, batch
            )
        elif not warehouse.table(SNAPSHOT).has(batch):
            affected_hours = materialize(
                accepted.select(
                    time_bucket_index("reading_at", HOUR).alias("hour")
                ).distinct()
            )
            days = reading_table.days_of(bounds.sensor_days)
            stored_readings = reading_table.read(days=days).filter(
                _in_hour_range("reading_at", batch_hours.start, batch_hours.stop)
            )
            affected_readings = stored_readings.join(
                affected_hours,
                time_bucket_index("reading_at", HOUR) == col("hour"),
                "left_semi",
            )
            upsert_snapshots(
                warehouse,
                build_hourly_snapshots(affected_readings, sensors),
                as_of,
                batch,
            )
            latest_hours = [
                row.hour
                for row in affected_hours.orderBy(desc("hour")).take(_BASELINE_HOURS)
            ]
            cached_hours.counted = list(
                dict.fromkeys([*latest_hours, *cached_hours.counted])
            )[: 2 * _BASELINE_HOURS]

        if cached_hours.edges:
            warehouse.table(EDGE_READING).append(accepted, batch)
        if any(hour in batch_hours for hour in cached_hours.summed):
            cached_hours.summed = []
        if not self._notes.exists(self._note_name()):
            self._notes.publish_json(self._note_name(), asdict(cached_hours))

    def _sums(self, hours: Sequence[int]) -> DataFrame:
        table = self._warehouse.table(SENSOR_HOUR)
        cached_hours = self._known
        if missing_hours := sorted(set(hours) - set(cached_hours.summed)):
            new_sums = materialize(
                aggregate_baseline_sums(
                    self._readings_in(missing_hours),
                    "sensor_id",
                    hour_start("reading_at").alias("hour"),
                )
            )
            if (
                len(missing_hours) == len(hours)
                or len(cached_hours.summed) > 2 * _BASELINE_HOURS
            ):
                table.replace(
                    new_sums.union(
                        table.read().filter(
                            _in_hours("hour", set(hours) - set(missing_hours))
                        )
                    )
                )
                cached_hours.summed = list(hours)
            else:
                table.append(new_sums)
                cached_hours.summed += missing_hours
        return table.read().filter(_in_hours("hour", hours))

    def _edge_readings(self, hours: Sequence[int]) -> DataFrame:
        table = self._warehouse.table(EDGE_READING)
        if not set(hours) <= set(self._known.edges):
            table.replace(self._readings_in(hours))
            self._known.edges = list(hours)
        return table.read().filter(_in_hours("reading_at", hours))

    def _readings_in(self, hours: Sequence[int]) -> DataFrame:
        stored_readings = self._warehouse.read(
            READING, since=_hour_start(hours[0]), until=_hour_start(hours[-1] + 1)
        )
        return stored_readings.filter(_in_hours("reading_at", hours))

    def _note_name(self) -> str:
        return f"readings-{self._warehouse.table(READING).version:012d}.json"


def _hours_spanned(bounds: ReadingBounds) -> range:
    micros_per_hour = micros(HOUR)
    return (
        range(0)
        if bounds.first is None
        else range(bounds.first // micros_per_hour, bounds.last // micros_per_hour + 1)
    )


def _hour_start(hour: int) -> datetime | None:
    """Return the start of an epoch hour, or None (unbounded) if an extreme device timestamp overflows ``datetime``."""
    try:
        return from_micros(hour * micros(HOUR))
    except OverflowError:
        return None


def _in_hours(column: str, hours: Collection[int]) -> Column:
    """Build a predicate with one range per run of consecutive hours, so it can be pushed down to the Parquet scan."""
    starts = sorted(hour for hour in hours if hour - 1 not in hours)
    stops = sorted(hour + 1 for hour in hours if hour + 1 not in hours)
    return reduce(
        or_,
        [
            _in_hour_range(column, *hour_range)
            for hour_range in zip(starts, stops, strict=True)
        ],
        lit(False),
    )


def _in_hour_range(column: str, start: int, stop: int) -> Column:
    return (col(column) >= time_bucket_start(lit(start), HOUR)) & (
        col(column) < time_bucket_start(lit(stop), HOUR)
    )
