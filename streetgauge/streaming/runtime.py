"""Streaming sources and helpers for running and replaying streaming queries."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, percentile_approx, unix_micros
from pyspark.sql.streaming import StreamingQuery

from streetgauge.plans.sizes import compute_partition_count
from streetgauge.plans.staging import staging_scope
from streetgauge.sources.files import Folder
from streetgauge.sources.schemas import Layout
from streetgauge.sources.table import Batch
from streetgauge.sources.warehouse import Warehouse

BYTES_PER_BATCH = 64 * 2**30


@dataclass(frozen=True)
class Feed:
    """A named input to a streaming query, with its trigger interval.

    Progress is checkpointed per ``name``, so the same tables can be backfilled first and then receive live input.
    If ``every`` is set, the query keeps running and triggers at that interval. Otherwise it stops once caught up.
    """

    name: str
    every: timedelta | None = None

    def batch(self, stream_name: str, batch_id: int = 0) -> Batch:
        return Batch(f"{stream_name}-{self.name}", batch_id)


HISTORY_INPUT = Feed("history")


def read_parquet_stream(
    spark: SparkSession, path: str, spec: Layout, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Return a streaming DataFrame over the existing and newly added Parquet files at ``path``."""
    # Spark streams only from directories and globs. Wrapping the name in a glob lets the path be a single file too.
    parent, _, name = str(path).rstrip("/").rpartition("/")
    glob_pattern = f"{parent or '.'}/{{{name}}}"
    return (
        spark.readStream.schema(spec.ddl)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(glob_pattern)
    )


def start_foreach_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, Batch], None],
    feed: Feed,
) -> StreamingQuery:
    """Start or resume the stream called ``name``, passing each micro-batch to ``process_batch``.

    A batch that Spark retries after a failure keeps the same identifier, which allows idempotent table writes.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staging_scope():
            process_batch(batch_df, feed.batch(name, batch_id))

    trigger = (
        {"processingTime": f"{feed.every.total_seconds()} seconds"}
        if feed.every
        else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .option("checkpointLocation", warehouse.stream_path(feed.batch(name).source))
        .trigger(**trigger)
        .start()
    )


@contextmanager
def shuffles_sized_for(batch_rows: DataFrame) -> Iterator[None]:
    """Temporarily scale the shuffle partition count to fit a large micro-batch.

    A batch may hold a few seconds of input or years of history. Unlike a repartition, changing the config preserves
    partial aggregation before the shuffle. Each streaming query has its own session, so other jobs are unaffected.
    """
    spark = batch_rows.sparkSession
    num_partitions = compute_partition_count(batch_rows)
    conf_overrides = {}
    if num_partitions > spark.sparkContext.defaultParallelism:
        # AQE coalesces by compressed size, which would merge millions of narrow rows back into one partition.
        conf_overrides = {
            "spark.sql.shuffle.partitions": num_partitions,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    original_conf = {key: spark.conf.get(key) for key in conf_overrides}
    try:
        for key, value in conf_overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def replay(
    start_query: Callable[..., StreamingQuery],
    warehouse: Warehouse,
    num_steps: int,
    **inputs_by_time_column: DataFrame,
) -> None:
    """Backfill a stream that requires time-ordered input, in ``num_steps`` chunks of similar size.

    Each input is split at its own time quantiles and read as a separate source, so one may run ahead of another. Each
    step releases the next chunks and runs the query until it has caught up. Calling this again resumes an unfinished
    replay without reprocessing any data.
    """
    spark, sources = warehouse.spark, []
    for time_column, df in inputs_by_time_column.items():
        replay_dir = Folder(
            spark, warehouse.stream_path(f"replay_{start_query.__name__}/{time_column}")
        )
        if not replay_dir.exists("parts.json"):
            replay_dir.publish_json(
                "parts.json",
                {
                    "folder": _write_parts(df, time_column, num_steps, replay_dir),
                    "steps": num_steps,
                },
            )
        manifest = replay_dir.read_json("parts.json")
        sources.append(
            (
                Folder(spark, f"{replay_dir.path}/{manifest['folder']}"),
                df.schema,
                manifest["steps"],
            )
        )

    for step in range(max(source_steps for *_, source_steps in sources)):
        for parts_dir, *_ in sources:
            if parts_dir.exists(f"step={step}"):
                parts_dir.move(f"step={step}", f"released-{step}")
        if any(parts_dir.exists(f"released-{step}") for parts_dir, *_ in sources):
            streams = [
                spark.readStream.schema(schema).parquet(f"{parts_dir.path}/released-*")
                for parts_dir, schema, _ in sources
            ]
            start_query(*streams, warehouse, HISTORY_INPUT).awaitTermination()


def _write_parts(
    df: DataFrame, time_column: str, num_steps: int, replay_dir: Folder
) -> str:
    event_micros = unix_micros(time_column)
    quantiles = [step / num_steps for step in range(1, num_steps + 1)]
    boundaries = (
        df.agg(percentile_approx(event_micros, quantiles, 100 * num_steps)).first()[0]
        or []
    )
    step = sum(
        ((event_micros > boundary).cast("int") for boundary in boundaries[:-1]), lit(0)
    )
    dir_name = f"parts-{uuid.uuid4().hex}"
    df.withColumn("step", step).write.partitionBy("step").parquet(
        f"{replay_dir.path}/{dir_name}"
    )
    return dir_name
