"""Intermediate results stored in the cluster's shared checkpoint directory, where they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_staged_in_scope: ContextVar[list | None] = ContextVar("staged_in_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="streetgauge-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, truncating its lineage like ``checkpoint``.

    This enables column pruning downstream and gives Spark the actual size for choosing between a broadcast
    and a shuffle join. The new directory is deleted when the enclosing ``staging_scope`` ends, or at
    application exit if there is none.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "stage")
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        path
    )

    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(
        spark.sparkContext._jsc.hadoopConfiguration()
    )
    if (staged_paths := _staged_in_scope.get()) is None:
        file_system.deleteOnExit(hadoop_path)
    else:
        staged_paths.append((file_system, hadoop_path))
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete the directories ``materialize`` created in this context, so they do not accumulate in long-running jobs."""
    staged_paths = []
    token = _staged_in_scope.set(staged_paths)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for file_system, hadoop_path in staged_paths:
            file_system.delete(hadoop_path, True)
