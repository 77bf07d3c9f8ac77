"""Read and write pages as WARC 1.1 archives, with one gzip member per record."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    date_format,
    expr,
    lit,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    struct,
    timestamp_add,
    unix_micros,
    when,
    zeroifnull,
)

from streetgauge.llm.columns import cast_id, text_or_empty
from streetgauge.llm.udfs import text_udf
from streetgauge.plans.sizes import broadcast_if_small, repartition_if_small
from streetgauge.plans.staging import materialize
from streetgauge.sources.files import Folder

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URI = "about:blank"

_GZIP_WBITS = zlib.MAX_WBITS | 16
_BLANK_LINE = b"\r\n\r\n"
_CONTENT_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*([0-9]+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE = re.compile(
    rb"\r\ncontent-type:[ \t]*application/http", re.IGNORECASE
)
_READ_BYTES = 2**13
_BATCH_BYTES = 2**22
# Object stores implement rename as a copy, so run many renames concurrently.
_MAX_CONCURRENT_RENAMES = 64


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: Column | None = None,
    min_revisit_bytes: int = 100,
    records_per_file: int = 10_000,
    level: int = 1,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to ``*.warc.gz`` files in a new folder.

    The payload is the UTF-8 encoded HTML. Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with
    the smallest id is stored as a response, and the others become revisit records that refer to it. Writes use Spark's
    commit protocol, so any Hadoop file system is supported and task retries do not duplicate records.

    Null HTML is written as an empty payload, a null URL as ``about:blank``, and a missing capture time as the Unix
    epoch. A page with a null id is always a response and is never a revisit target. Duplicate rows are all written, and
    rows that tie for the smallest id are all responses. Other columns are ignored. Pages are never truncated, and empty
    input produces an empty archive.
    """
    epoch_micros = zeroifnull(unix_micros(lit(captured_at).cast("timestamp")))
    captured_at_utc = timestamp_add(
        "MICROSECOND", epoch_micros, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    captures = repartition_if_small(pages).select(
        cast_id("page_id"),
        _escape_uri(col("url").cast("string")).alias("uri"),
        date_format(captured_at_utc, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("date"),
        text_or_empty("html").cast("binary").alias("payload"),
    )
    captures = captures.withColumn("digest", sha2("payload", 256))

    original = F.min(struct("page_id", "uri", "date")).alias("original")
    dedup_candidates = captures.filter(
        f"page_id IS NOT NULL AND octet_length(payload) >= {min_revisit_bytes}"
    )
    originals = materialize(
        dedup_candidates.groupBy("digest")
        .agg(original, count("*").alias("copies"))
        .filter("copies > 1")
    )
    records = captures.join(
        broadcast_if_small(originals, 256 + octet_length("original.uri")),
        "digest",
        "left",
    )

    members = records.select(
        _gzip_without_last_zero(_build_record(), level).cast("string")
    )
    members.write.options(maxRecordsPerFile=records_per_file, compression="none").text(
        folder, lineSep="\0"
    )
    output_folder = Folder(pages.sparkSession, folder)
    part_files = output_folder.names("part-*.txt")
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(
            pool.map(
                output_folder.move,
                part_files,
                [f"{name.removesuffix('.txt')}.warc.gz" for name in part_files],
            )
        )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all ``*.warc.gz`` records in a folder, with each gzip member's ``archive``, ``offset`` and ``length``.

    Each task holds one file in memory at a time. Revisit records are not resolved, so their ``payload`` is empty.
    A corrupt or truncated archive fails the job.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
    )
    records = files.select("path", "content").mapInArrow(
        _parse_archive_batches,
        "archive string, offset bigint, length bigint, header string, payload binary",
    )

    def extract_field(name: str) -> Column:
        return nullif(
            regexp_extract("header", rf"(?i)\n{name}:[ \t]*([^\r]*)", 1), lit("")
        )

    return records.select(
        "archive",
        "offset",
        "length",
        extract_field("WARC-Type").alias("record_type"),
        extract_field("WARC-Record-ID").alias("record_id"),
        extract_field("WARC-Target-URI").alias("url"),
        extract_field("WARC-Date").try_cast("timestamp").alias("captured_at"),
        extract_field("WARC-Refers-To").alias("refers_to_record"),
        extract_field("Page-ID").try_cast("bigint").alias("page_id"),
        "payload",
    )


def _escape_uri(url: Column) -> Column:
    """Percent-encode whitespace that would break the header line."""
    for character in "\t\n\r ":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return coalesce(nullif(url, lit("")), lit(UNKNOWN_URI))


def _build_record() -> Column:
    is_revisit = col("page_id") > col("original.page_id")
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": octet_length("payload"),
    }
    http_header = _build_header("HTTP/1.1 200 OK", http_fields)
    stored_payload = when(is_revisit, lit(b"")).otherwise(col("payload"))
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id", "uri", "date"),
        "WARC-Date": col("date"),
        "WARC-Target-URI": col("uri"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(
            is_revisit, _record_id("original.page_id", "original.uri", "original.date")
        ),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.uri")),
        "WARC-Refers-To-Date": when(is_revisit, col("original.date")),
        "Page-ID": col("page_id"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": octet_length(http_header) + octet_length(stored_payload),
    }
    return concat(
        _build_header("WARC/1.1", warc_fields),
        http_header,
        stored_payload,
        lit(_BLANK_LINE),
    )


def _build_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Build a header block from the non-null fields, terminated by a blank line."""
    lines = [
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n")).cast("binary")


def _record_id(*key_cols: str) -> Column:
    """Build a name-based UUID, so revisits can reference their response and reruns produce the same ids."""
    md5_hex = md5(concat_ws(" ", "digest", *key_cols))
    return regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _gzip_without_last_zero(record: Column, level: int) -> Column:
    """Gzip each record and strip the trailing zero byte, which Spark's text writer restores as the line separator.

    A gzip member ends with the high byte of its uncompressed size. That byte is nonzero for records of 16 MiB or more,
    so an empty member is appended to those.
    """

    @text_udf("binary")
    def compress_batch(records: pa.Array) -> pa.Array:
        empty_member = zlib.compress(b"", wbits=_GZIP_WBITS)
        members = (
            zlib.compress(value.as_buffer(), level, _GZIP_WBITS) for value in records
        )
        return pa.array(
            [
                (member + empty_member if member[-1] else member)[:-1]
                for member in members
            ],
            pa.binary(),
        )

    return compress_batch(record)


def _parse_archive_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            list(map(pa.array, zip(*rows))),
            ["archive", "offset", "length", "header", "payload"],
        )

    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for offset, length, member in _iter_gzip_members(
                memoryview(content.as_buffer()), path
            ):
                rows += [
                    (path, offset, length, *record)
                    for record in _iter_records(member, path)
                ]
                buffered_bytes += len(member)
                if buffered_bytes >= _BATCH_BYTES:
                    yield to_record_batch(rows)
                    rows, buffered_bytes = [], 0
    if rows:
        yield to_record_batch(rows)


def _iter_gzip_members(
    content: memoryview, path: str
) -> Iterator[tuple[int, int, bytes]]:
    offset = 0
    while offset < len(content):
        start = offset
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        while not decompressor.eof:
            chunk = content[offset : offset + _READ_BYTES]
            if not chunk:
                raise ValueError(f"{path} is cut off in the record at byte {start}.")
            parts.append(decompressor.decompress(chunk))
            offset += len(chunk) - len(decompressor.unused_data)
        yield start, offset - start, b"".join(parts)


def _iter_records(member: bytes, path: str) -> Iterator[tuple[str, bytes]]:
    """Yield the header and payload of each record. Some writers put an entire archive in one gzip member."""
    offset = 0
    while offset < len(member):
        header = member[offset : max(offset, member.find(_BLANK_LINE, offset))]
        length_match = _CONTENT_LENGTH.search(header)
        start = offset + len(header) + len(_BLANK_LINE)
        if not (
            header.startswith(b"WARC/")
            and length_match
            and member.startswith(_BLANK_LINE, start + int(length_match[1]))
        ):
            raise ValueError(f"{path} holds something that is not a whole WARC record.")
        block = member[start : start + int(length_match[1])]
        yield header.decode(errors="replace"), (
            block.partition(_BLANK_LINE)[2]
            if _HTTP_CONTENT_TYPE.search(header)
            else block
        )
        offset = start + len(block) + len(_BLANK_LINE)
