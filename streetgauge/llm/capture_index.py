"""Build a globally sorted index of the captures in WARC archives using an external merge sort."""

from __future__ import annotations

from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    reverse,
    sha2,
    sort_array,
    spark_partition_id,
    split,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)

from streetgauge.llm.columns import text_or_empty
from streetgauge.llm.loser_tree import merge_runs
from streetgauge.plans.blocks import BLOCK_COL, IS_HOT_COL, BlockPartitioner
from streetgauge.plans.joins import skew_join
from streetgauge.plans.staging import materialize

# The sort key ends with archive and offset so that captures sharing a URL and timestamp can be split across ranges.
_SORT_COLUMNS = ("url_key", "micros", "page_order", "archive", "offset")
_NULL_SENTINEL = -(2**63)
_URL_PARTS = r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www[0-9]*\.)?([^/?#]*?)\.?(?::([0-9]*))?(/[^?#]*)?"
_URL_PARTS += r"(?:\?([^#]*))?(?:#.*)?$"


def url_key(url: Column) -> Column:
    """Normalise a URL to a SURT-style key so that URLs from the same site sort together.

    For example, ``https://www.Example.com/a?y&x#top`` becomes ``com,example)/a?x&y``.
    """
    host, port, path, query = (
        regexp_extract(lower(url), _URL_PARTS, group) for group in (1, 2, 3, 4)
    )
    return concat(
        array_join(reverse(split(host, r"\.")), ","),
        regexp_replace(concat(lit(":"), port), "^:(80|443)?$", ""),
        lit(")"),
        regexp_replace(path, "^$", "/"),
        regexp_replace(array_join(sort_array(split(query, "&")), "&"), "^(?=.)", "?"),
    )


def index_captures(records: DataFrame) -> DataFrame:
    """Build one index entry per response or revisit in ``records``, as returned by ``warc.read_archives``.

    Each partition is sorted and materialized as a run. The key space is split into ranges of similar size, and a
    loser tree performs a k-way merge of the run segments in each range. ``position`` is an entry's global position,
    ordered by ``url_key`` and ``captured_at``. ``capture_number`` is its zero-based index among the ``n_captures``
    captures of its URL.

    ``payload_bytes`` and ``payload_digest`` (SHA-256) are computed from the stored payload. A revisit takes them from
    the response it references, whose page id is ``refers_to``. All three are null if that response is not in
    ``records``. Ties are broken by ascending page id, then by archive and offset. Null timestamps and ids sort first.
    """
    entries = records.filter("record_type IN ('response', 'revisit')").select(
        url_key(text_or_empty("url")).alias("url_key"),
        coalesce(unix_micros("captured_at"), lit(_NULL_SENTINEL)).alias("micros"),
        coalesce("page_id", lit(_NULL_SENTINEL)).alias("page_order"),
        *"archive offset length url page_id record_type record_id refers_to_record".split(),
        octet_length("payload").cast("bigint").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
    )
    run_columns = {"run": spark_partition_id(), "place": monotonically_increasing_id()}
    merged = materialize(
        _merge_sorted_runs(
            materialize(
                entries.sortWithinPartitions(*_SORT_COLUMNS).withColumns(run_columns)
            )
        )
    )

    url_stats = merged.groupBy("url_key").agg(
        F.min("position").alias("first"), count("*").alias("n_captures")
    )
    return skew_join(_resolve_revisits(merged), url_stats, "url_key").select(
        "position",
        "url_key",
        timestamp_micros(nullif("micros", lit(_NULL_SENTINEL))).alias("captured_at"),
        (col("position") - col("first")).alias("capture_number"),
        *"n_captures url page_id record_type refers_to payload_bytes payload_digest archive offset length".split(),
    )


def _merge_sorted_runs(runs: DataFrame) -> DataFrame:
    partitioned = (
        BlockPartitioner(runs, [], _SORT_COLUMNS, cut_small=True)
        .assign(runs)
        .drop(IS_HOT_COL)
    )
    preceding_blocks = Window.orderBy(BLOCK_COL).rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_offsets = (
        partitioned.groupBy(BLOCK_COL)
        .count()
        .select(
            BLOCK_COL,
            zeroifnull(F.sum("count").over(preceding_blocks)).alias("position"),
        )
    )

    def merge_range(entries: pa.Table) -> pa.Table:
        entries = entries.sort_by("place")
        keys = zip(
            *[entries[name].to_pylist() for name in (*_SORT_COLUMNS, "run")],
            range(len(entries)),
        )
        run_segments = [
            list(segment) for _, segment in groupby(keys, lambda key: key[-2])
        ]
        start = entries["position"][0].as_py()
        sorted_entries = entries.take(
            [key[-1] for key in merge_runs(run_segments)]
        ).drop_columns("position")
        return sorted_entries.append_column(
            "position", pa.array(range(start, start + len(entries)), pa.int64())
        )

    # Safe to broadcast: BlockPartitioner caps the number of ranges regardless of data size.
    with_offsets = partitioned.join(broadcast(block_offsets), BLOCK_COL)
    merged = with_offsets.groupBy(BLOCK_COL).applyInArrow(
        merge_range, with_offsets.schema.toNullable()
    )
    return merged.drop(BLOCK_COL, "run", "place", "page_order")


def _resolve_revisits(entries: DataFrame) -> DataFrame:
    responses = entries.filter("record_type = 'response'")
    revisits = entries.filter("record_type = 'revisit'")
    payloads = responses.select(
        col("record_id").alias("refers_to_record"),
        col("page_id").alias("refers_to"),
        "payload_bytes",
        "payload_digest",
    ).dropDuplicates(["refers_to_record"])
    resolved = skew_join(
        revisits.drop("payload_bytes", "payload_digest"),
        payloads,
        "refers_to_record",
        "left",
    )
    return resolved.unionByName(responses, allowMissingColumns=True)
