"""Arrow UDF helpers for passing full document text to Python workers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.functions import arrow_udf

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20


def text_udf(return_type: str) -> Callable:
    """Return an ``arrow_udf`` decorator, and set a small Arrow batch size on the session if none is configured.

    Each task holds several off-heap copies of its batch, and text batches always reach Spark's 64 MB default limit.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    return arrow_udf(return_type)
