"""Tests for reading and writing WARC files. All URLs, pages and corrupt archives are synthetic."""

import base64
import gzip
import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.datasource import (
    EqualTo,
    GreaterThan,
    In,
    IsNull,
    Not,
    StringStartsWith,
)
from pyspark.sql.types import StructType

from tests.helpers import assert_rows_equal, make_dataframe, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns
from wordmill.llm import warc_source
from wordmill.llm.queries import warc_round_trip
from wordmill.llm.warc import archive_pages, read_warc, restore_pages
from wordmill.llm.warc_source import SCHEMA, FilteringWarcReader, WarcFormatError

PAGES_SCHEMA = "page_id bigint, url string, html string"
DATE = "2024-01-31T12:00:00Z"
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nX-Note: folded\r\n\tline\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: http://a.test/\r\nContent-Type: application/http\r\n"
    b"Content-Length: 23\r\n\r\nHTTP/1.1 200 OK\r\n\r\n\xff\xfe\r\n\r\n\r\n"
)


def records(path, *filters, schema=SCHEMA) -> list[dict]:
    reader = FilteringWarcReader(str(path), StructType.fromDDL(schema), 1 << 20)
    assert reader.pushFilters(list(filters)) == []
    return [
        row
        for partition in reader.partitions()
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]


def test_round_trip_preserves_edge_case_pages_and_deduplicates_payloads(
    spark, tmp_path
):
    htmls = [
        *EDGE_CASE_TEXTS,
        "same page",
        "same page",
        "same page",
        "one",
        THIRD_PARTY_WARC.decode("latin-1"),
        "x" * 3_000_000,
    ]
    rows = [(n, f"http://a.test/{n}", html) for n, html in enumerate(htmls)]
    rows += [rows[8], rows[9], (None, None, "same page")]
    archive_dir = str(tmp_path / "with space %20")
    pages_df = make_dataframe(
        spark, [*rows, (99, "http://a.test/é\r\nWARC-Type: x", "z")], PAGES_SCHEMA
    )
    archive_pages(
        with_conflicting_columns(pages_df), archive_dir, DATE, min_revisit_bytes=5
    )
    expected = [
        (
            page_id,
            url,
            *(("revisit", 9) if page_id in (7, 8) else ("response", None)),
            (html or "").encode(),
        )
        for page_id, url, html in [
            *rows,
            (99, "http://a.test/é%0D%0AWARC-Type: x", "z"),
        ]
    ]
    assert_rows_equal(restore_pages(spark, archive_dir), expected)
    assert {
        row["payload"]
        for row in records(archive_dir, EqualTo(("record_type",), "revisit"))
    } == {b""}


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_large_files_roll_over_and_are_read_in_splits(spark, tmp_path, compression):
    rng = random.Random(0)
    rows = [(n, f"http://a.test/{n}", rng.randbytes(100_000).hex()) for n in range(40)]
    pages_df = make_dataframe(spark, rows, PAGES_SCHEMA).coalesce(1)
    archive_pages(
        pages_df, str(tmp_path), DATE, compression=compression, fileBytes=3 << 20
    )
    records_df = read_warc(
        spark,
        str(tmp_path),
        where="target_uri != 'http://a.test/0'",
        partitionBytes=1 << 20,
    )
    assert records_df.rdd.getNumPartitions() > len(list(tmp_path.glob("*.offsets"))) > 1
    assert not re.search(
        "Filter .*target_uri",
        records_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert_rows_equal(
        records_df.selectExpr("target_uri", "string(payload)"),
        [row[1:] for row in rows[1:]],
    )


def test_filters_do_not_leak_between_scans_of_the_same_dataframe(spark, tmp_path):
    (tmp_path / "crawl.warc").write_bytes(THIRD_PARTY_WARC)
    types_df = read_warc(spark, str(tmp_path), where="content_length > 0").select(
        "record_type"
    )
    union_df = types_df.filter("record_type = 'response'").union(
        types_df.filter("record_type = 'warcinfo'")
    )
    for result_df in (union_df, types_df):
        assert_rows_equal(result_df, [("response",), ("warcinfo",)])


def test_reads_third_party_archive(spark, tmp_path):
    (tmp_path / "crawl.warc.gz").write_bytes(gzip.compress(THIRD_PARTY_WARC))
    (tmp_path / "_part-of-a-lost-task.warc.draft").write_bytes(THIRD_PARTY_WARC)
    info, response = records(tmp_path)
    assert (info["record_type"], info["headers"], info["payload"]) == (
        "warcinfo",
        [("X-Note", "folded line")],
        b"info",
    )
    assert (response["http_head"], response["payload"]) == (
        "HTTP/1.1 200 OK\r\n\r\n",
        b"\xff\xfe\r\n",
    )


@pytest.mark.parametrize(
    "wanted, types",
    [
        (In(("record_type",), ("warcinfo", "request")), ["warcinfo"]),
        (GreaterThan(("content_length",), 4), ["response"]),
        (IsNull(("target_uri",)), ["warcinfo"]),
        (Not(StringStartsWith(("target_uri",), "http")), []),
    ],
)
def test_filter_pushdown_and_column_pruning_skip_block_decoding(
    spark, tmp_path, monkeypatch, wanted, types
):
    (tmp_path / "crawl.warc").write_bytes(THIRD_PARTY_WARC)
    decoded_blocks = []
    monkeypatch.setattr(
        warc_source, "_split_block", lambda block, _: decoded_blocks.append(block) or {}
    )
    assert [row["record_type"] for row in records(tmp_path, wanted)] == types
    assert len(records(tmp_path, schema="record_type string")) == 2
    assert len(decoded_blocks) == len(types)


@pytest.mark.parametrize(
    "content",
    [
        THIRD_PARTY_WARC[:30],
        THIRD_PARTY_WARC[:-8],
        b"<html>",
        THIRD_PARTY_WARC.replace(b": 4", b": -4"),
    ],
)
def test_corrupt_archive_raises_format_error(spark, tmp_path, content):
    (tmp_path / "crawl.warc").write_bytes(content)
    with pytest.raises(WarcFormatError, match="crawl.warc"):
        records(tmp_path)


@pytest.mark.parametrize(
    "content",
    [gzip.compress(THIRD_PARTY_WARC)[:-20], THIRD_PARTY_WARC],
    ids=["cut off", "plain"],
)
def test_invalid_gzip_raises_format_error(spark, tmp_path, content):
    (tmp_path / "crawl.warc.gz").write_bytes(content)
    with pytest.raises(WarcFormatError, match="crawl.warc.gz"):
        records(tmp_path)


def test_empty_table_round_trip(spark, tmp_path):
    archive_pages(make_dataframe(spark, [], PAGES_SCHEMA), str(tmp_path / "new"), DATE)
    assert restore_pages(spark, str(tmp_path / "new")).isEmpty()


def test_round_trip_query_reports_duplicates_as_revisits(spark, tmp_path):
    htmls = ["<p>é</p>", None, "<p>é</p>", "", "other"]
    make_dataframe(
        spark, [(n, None, html) for n, html in enumerate(htmls)], PAGES_SCHEMA
    ).write.parquet(f"{tmp_path}/pages.parquet")
    payloads = [(html or "").encode() for html in htmls]
    digests = [
        base64.b32encode(hashlib.sha1(payload).digest()).decode()
        for payload in payloads
    ]
    expected = [
        (
            n,
            len(payloads[n]),
            digests[n],
            "revisit" if response_page_id else "response",
            response_page_id,
        )
        for n, response_page_id in enumerate([2, 3, None, None, None])
    ]
    assert_rows_equal(warc_round_trip(spark, str(tmp_path)), expected)


def test_round_trip_query_matches_reference(spark, data_root):
    pages = collect_sorted_rows(
        pq.read_table(f"{data_root}/sf0.01/pages.parquet", columns=["page_id", "html"])
    )
    payloads = {page_id: (html or "").encode() for page_id, html in pages}
    expected = []
    for page_id, payload in payloads.items():
        response_page_id = max(
            other_id for other_id in payloads if payloads[other_id] == payload
        )
        record = (
            ("response", None)
            if response_page_id == page_id
            else ("revisit", response_page_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *record,
            )
        )
    assert_rows_equal(warc_round_trip(spark, f"{data_root}/sf0.01"), expected)
