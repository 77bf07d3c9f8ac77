import gzip
import hashlib
import random
from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit, timestamp_seconds

from streetgauge.llm import jobs
from streetgauge.llm.capture_index import index_captures, url_key
from streetgauge.llm.loser_tree import merge_runs
from streetgauge.llm.warc import read_archives, write_archives
from tests.llm.corpus import make_corpus_df, run_reference_sql, with_conflicting_columns
from tests.support import assert_same_rows, collect_records, values


def round_trip_archives(pages_df, tmp_path, **options):
    write_archives(pages_df, str(tmp_path / "archives"), **options)
    return read_archives(pages_df.sparkSession, str(tmp_path / "archives"))


@given(st.lists(st.lists(st.tuples(st.integers(0, 9))).map(sorted)))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(item for run in runs for item in run)


def test_archived_pages_match_reference_sql(spark, sample_data):
    result_df = jobs.archive_pages(spark, str(sample_data / "sf0.01"))
    history_columns = ["position", "url_key", "capture_number", "n_captures"]
    assert_same_rows(
        result_df,
        run_reference_sql(sample_data / "sf0.01", "archived_payloads"),
        history_columns,
    )


def test_each_record_is_a_gzip_member_at_its_offset(spark, tmp_path):
    html = "é\r\n\r\nWARC/1.1\0" + "x" * 100
    pages_df = make_corpus_df(
        spark,
        "pages",
        [(1, "http://example.com/a b\r\nPage-ID: 9", html), (2, "example.org", html)],
    )
    captured_at = lit(datetime(2024, 1, 31, 9, 45, tzinfo=UTC))
    response, revisit = collect_records(
        round_trip_archives(pages_df, tmp_path, captured_at=captured_at).orderBy(
            "page_id"
        )
    )
    assert (response["payload"], revisit["payload"]) == (html.encode(), b"")
    assert revisit["refers_to_record"] == response["record_id"] != revisit["record_id"]

    archive_bytes = Path(urlparse(response["archive"]).path).read_bytes()
    http_block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 115\r\n\r\n{html}"
    assert gzip.decompress(
        archive_bytes[response["offset"] :][: response["length"]]
    ).decode().split("\r\n", 10) == [
        "WARC/1.1",
        "WARC-Type: response",
        f"WARC-Record-ID: {response['record_id']}",
        "WARC-Date: 2024-01-31T09:45:00.000000Z",
        "WARC-Target-URI: http://example.com/a%20b%0D%0APage-ID:%209",
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(html.encode()).hexdigest()}",
        "Page-ID: 1",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http_block.encode())}",
        "",
        f"{http_block}\r\n\r\n",
    ]


def test_capture_index_is_globally_sorted_despite_url_skew(
    spark, tmp_path, as_if_large
):
    rng = random.Random(0)
    paths = [rng.choice(["hot", f"é{n % 7}", f"z{n % 90}"]) for n in range(1500)]
    pages_df = make_corpus_df(
        spark,
        "pages",
        [(n, f"http://example.com/{path}", path * 50) for n, path in enumerate(paths)],
    )
    captured_at = timestamp_seconds(col("page_id") * 7 % 11)
    index_df = index_captures(
        round_trip_archives(
            pages_df, tmp_path, captured_at=captured_at, records_per_file=100
        )
    )

    sorted_ids = sorted(range(1500), key=lambda n: (paths[n], n * 7 % 11, n))
    first_positions = {
        paths[n]: position for position, n in reversed(list(enumerate(sorted_ids)))
    }
    expected = [
        (position, n, position - first_positions[paths[n]], paths.count(paths[n]))
        for position, n in enumerate(sorted_ids)
    ]
    assert (
        values(
            index_df,
            "position",
            "page_id",
            "capture_number",
            "n_captures",
            by="position",
        )
        == expected
    )


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "https://www.Example.com/a?y=1&x=2#top": "com,example)/a?x=2&y=1",
        "http://user@blog.example.com:80": "com,example,blog)/",
        "example.org.:8080?": "org,example:8080)/",
        "": ")/",
    }
    urls_df = make_corpus_df(spark, "pages", enumerate(expected_keys))
    assert (
        dict(values(urls_df.withColumn("key", url_key(col("url"))), "url", "key"))
        == expected_keys
    )


def test_reads_third_party_archives_and_raises_on_corruption(spark, tmp_path):
    # Synthetic archive: a single gzip member, with a revisit that refers to a response outside the archive.
    warcinfo = b"WARC/1.0\r\nWARC-Type: warcinfo\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n"
    revisit = b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Refers-To: <urn:x>\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(warcinfo + revisit))
    records_df = read_archives(spark, str(tmp_path))
    assert values(records_df, "record_type", "payload") == [
        ("warcinfo", b"hi"),
        ("revisit", b""),
    ]
    assert values(
        index_captures(records_df), "position", "payload_bytes", "refers_to"
    ) == [(0, None, None)]

    for corrupt_bytes, expected_error in [
        (gzip.compress(warcinfo)[:-9], "cut off"),
        (gzip.compress(warcinfo[:-5]), "not a whole"),
    ]:
        (tmp_path / "a.warc.gz").write_bytes(corrupt_bytes)
        with pytest.raises(PythonException, match=expected_error):
            read_archives(spark, str(tmp_path)).collect()


def test_handles_edge_case_rows(spark, tmp_path):
    small = "x" * 99
    large = "é" * 50
    huge = "y" * 17_000_000
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "u", small),
        (4, "u", small),
        (None, "u", large),
        (5, "u", large),
    ]
    rows += [(5, "u", large), (6, "v", large), (7, "u", huge), (8, "u", huge)]
    index_df = index_captures(
        round_trip_archives(
            with_conflicting_columns(make_corpus_df(spark, "pages", rows)), tmp_path
        )
    )
    assert values(
        index_df, "page_id", "payload_bytes", "record_type", "refers_to", by="page_id"
    ) == [
        (None, 100, "response", None),
        (1, 0, "response", None),
        (2, 0, "response", None),
        (3, 99, "response", None),
        (4, 99, "response", None),
        (5, 100, "response", None),
        (5, 100, "response", None),
        (6, 100, "revisit", 5),
        (7, 17_000_000, "response", None),
        (8, 17_000_000, "revisit", 7),
    ]


def test_handles_empty_input(spark, tmp_path):
    assert (
        index_captures(
            round_trip_archives(make_corpus_df(spark, "pages", []), tmp_path)
        ).count()
        == 0
    )
