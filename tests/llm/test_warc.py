"""Tests for reading and writing WARC archives as DataFrames of record chunks."""

import base64
import gzip
import hashlib
import io
import tracemalloc
from pathlib import Path

import pytest

from holdfast.errors import HoldfastError
from holdfast.llm import jobs, warc
from holdfast.llm.jobs_sql import ARCHIVED_PAGES
from holdfast.llm.warc_format import read_chunks, write_chunks
from tests.llm.support import (
    PAGES_SCHEMA,
    run_sql,
    write_test_table,
    make_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

DATE = "2024-08-22T00:00:00Z"
# Synthetic pages, including one whose payload looks like a WARC record.
EDGE_CASE_PAGES = [
    (5, "http://example.org/a", "<p>twice é</p>"),
    (-3, "http://example.org/\r\nWARC-Type: revisit", "<p>twice é</p>"),
    (7, None, None),
    (6, "", ""),
    (
        8,
        "http://example.org/c",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
    ),
    (9, "http://example.org/long", "😀é." * 100_000),
]


def compute_sha1_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_warc_record(payload: bytes, digest: str) -> bytes:
    header = "WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\n"
    header += f"WARC-Payload-Digest: {digest}\r\nContent-Length: {len(payload)}\r\n\r\n"
    return header.encode() + payload + b"\r\n\r\n"


def test_archive_pages_matches_reference_sql(spark, small):
    result = jobs.archive_pages(spark, small)
    assert_same_rows(
        result.where("intact").drop("intact"), run_sql(ARCHIVED_PAGES, small, "pages")
    )


def test_edge_case_pages_and_skewed_payloads_match_reference_sql(
    spark, tmp_path, nothing_is_small
):
    duplicates = [
        (page_id, "http://example.org/", "not found") for page_id in range(100, 3000)
    ]
    data_dir = write_test_table(
        tmp_path, "pages", EDGE_CASE_PAGES + duplicates, PAGES_SCHEMA
    )
    result = jobs.archive_pages(spark, data_dir, out_dir=f"{data_dir}/with space")
    assert_same_rows(result.drop("intact"), run_sql(ARCHIVED_PAGES, data_dir, "pages"))


def test_chunks_have_running_digests_and_round_trip_after_shuffle(spark, tmp_path):
    pages = make_df(spark, EDGE_CASE_PAGES, PAGES_SCHEMA)
    warc.write_archives(
        warc.capture_pages(pages, DATE, chunk_bytes=999), f"{tmp_path}/first"
    )
    shuffled_df = warc.read_archives(spark, f"{tmp_path}/first", 5000).repartition(4)
    manifest_df = warc.write_archives(shuffled_df, f"{tmp_path}/second", regroup=True)
    assert sum(file.records for file in manifest_df.collect()) == len(EDGE_CASE_PAGES)

    chunks = warc.read_archives(spark, f"{tmp_path}/second", 100_000)
    payload = b""
    for chunk in chunks.where("target_uri LIKE '%long'").orderBy("chunk_no").collect():
        payload += chunk.data
        assert len(chunk.data) == 100_000 and chunk.is_last == (chunk.chunk_no == 6)
        assert (chunk.bytes_so_far, chunk.digest_so_far) == (
            len(payload),
            compute_sha1_digest(payload),
        )
    assert payload.decode() == EDGE_CASE_PAGES[-1][2]


def test_writes_records_in_standard_warc_format(spark, out_dir):
    warc.write_archives(
        warc.capture_pages(make_df(spark, [(1, "u:v", "hi")], PAGES_SCHEMA), DATE),
        out_dir,
    )
    (archive,) = Path(out_dir).iterdir()
    response = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    response += "Content-Length: 2\r\n\r\nhi"
    assert gzip.decompress(archive.read_bytes()).decode() == (
        "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:holdfast:page:1>\r\n"
        f"WARC-Date: {DATE}\r\nWARC-Target-URI: u:v\r\nWARC-Payload-Digest: {compute_sha1_digest(b'hi')}\r\n"
        f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(response)}\r\n\r\n"
        f"{response}\r\n\r\n"
    )
    with pytest.raises(HoldfastError, match="empty folder"):
        warc.write_archives(warc.read_archives(spark, out_dir), out_dir)


def test_capture_pages_handles_small_payloads_null_ids_and_duplicate_rows(spark):
    rows = [
        (1, "u", "ab"),
        (2, "u", "ab"),
        (3, "u", "abc"),
        (3, "u", "abc"),
        (None, "u", "abc"),
    ]
    pages = with_conflicting_columns(make_df(spark, rows, PAGES_SCHEMA))
    chunks = warc.capture_pages(pages, DATE, min_revisit_bytes=3)
    actual = collect_sorted_rows(
        chunks.select(warc.parse_page_id(chunks.record_id), "record_type")
    )
    assert actual == [(None, "revisit"), *((n, "response") for n in (1, 2, 3, 3))]


def test_reads_uncompressed_external_archive_and_verifies_digests(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(
        build_warc_record(b"one", compute_sha1_digest(b"one"))
        + build_warc_record(b"four", compute_sha1_digest(b"two"))
    )
    records = warc.summarize_records(warc.read_archives(spark, str(tmp_path)))
    assert collect_sorted_rows(records.select("payload_length", "intact")) == [
        (3, True),
        (4, False),
    ]


def test_streams_oversized_record_with_bounded_memory(tmp_path):
    source = io.BytesIO(gzip.compress(build_warc_record(bytes(1 << 26), ""), 1))
    tracemalloc.start()
    with open(tmp_path / "copy.warc.gz", "wb") as sink:
        assert write_chunks(read_chunks(gzip.open(source), 1 << 16), sink, 1) == 1
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 1 << 21


def test_rejects_malformed_archives_and_incomplete_records():
    valid_record = build_warc_record(b"payload", compute_sha1_digest(b"payload"))
    # These bytes are corrupted on purpose.
    for malformed in (valid_record[:-6], b"not an archive\r\n\r\n", valid_record[:30]):
        with pytest.raises(ValueError):
            list(read_chunks(io.BytesIO(malformed), 4))
    first, last = read_chunks(io.BytesIO(valid_record), 4)
    for chunks in ([first], [last], [last, first], [first, last | {"data": b"xyz"}]):
        with pytest.raises(ValueError):
            write_chunks(chunks, io.BytesIO(), 1)


def test_archive_pages_returns_no_records_for_empty_input(spark, tmp_path):
    assert (
        jobs.archive_pages(
            spark, write_test_table(tmp_path, "pages", [], PAGES_SCHEMA)
        ).collect()
        == []
    )
