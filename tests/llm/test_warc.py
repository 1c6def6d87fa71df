from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from dimkeep.llm.queries import archived_pages
from dimkeep.llm.warc import (
    read_archive,
    resolve_revisits,
    restore_payloads,
    write_archive,
)
from dimkeep.sources.small import create_small_dataframe
from tests.llm.corpora import read_table_rows
from tests.support import sort_rows, tuples

# Synthetic pages, including a payload that mimics a WARC record and a URL with an injected header.
PAGES = [
    *(
        (page_id, f"https://example.org/copy/{page_id}", "<p>the same page</p>")
        for page_id in range(100, 130)
    ),
    (
        1,
        "https://example.org/ä b",
        "<p>é</p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
    ),
    (2, "https://example.org/\r\nWARC-Type: revisit", "short"),
    (3, None, "short"),
    (4, "", None),
    (-5, "https://example.org/empty", ""),
    (6, "https://example.org/long", "<li>item</li>" * 200_000),
    (7, "https://example.org/twice", "in two equal rows"),
    (7, "https://example.org/twice", "in two equal rows"),
    (None, "https://example.org/no-id", "in two equal rows"),
]


def create_pages_df(spark, rows):
    df = create_small_dataframe(spark, rows, "page_id bigint, url string, html string")
    return df.selectExpr("*", "1 AS payload", "2 AS digest", "3 AS original")


def expected_records(rows, min_bytes=0):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = max(
            other_id
            for other_id, _, text in rows
            if other_id is not None and (text or "") == (html or "")
        )
        type_and_ref = (
            ("revisit", canonical_id)
            if page_id != canonical_id and len(payload) >= min_bytes
            else ("response", None)
        )
        yield page_id, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_ref


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("min_bytes", [0, 6])
def test_archive_round_trips_pages_and_deduplicates_payloads(spark, target, min_bytes):
    write_archive(create_pages_df(spark, PAGES), target, min_bytes, file_bytes=1500)
    records_df = read_archive(spark, target)
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    resolved_df = resolve_revisits(records_df).select(*columns)
    expected = list(expected_records(PAGES, min_bytes))
    assert tuples(resolved_df) == sort_rows(expected)
    assert tuples(records_df.select("page_id", "payload")) == sort_rows(
        (page_id, (html or "").encode() if record[3] == "response" else None)
        for (page_id, _, html), record in zip(PAGES, expected)
    )


@pytest.mark.usefixtures("as_if_large")
def test_restores_revisit_payloads_unless_response_is_missing(spark, target):
    write_archive(create_pages_df(spark, PAGES), target)
    restored_df = restore_payloads(
        read_archive(spark, target).filter("NOT page_id <=> 3")
    )
    assert tuples(restored_df.select("page_id", "payload")) == sort_rows(
        (page_id, None if page_id == 2 else (html or "").encode())
        for page_id, _, html in PAGES
        if page_id != 3
    )


def test_writes_one_gzip_member_per_record_with_standard_headers(spark, target):
    write_archive(
        create_pages_df(spark, PAGES[:2]).coalesce(1),
        target,
        captured_at=datetime(2025, 1, 2, tzinfo=timezone.utc),
    )
    records = {}
    for file in Path(target).glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
            version, *lines = header.decode().split("\r\n")
            fields, remaining = (
                dict(line.split(": ", 1) for line in lines),
                decompressor.unused_data,
            )
            assert (
                version == "WARC/1.1"
                and block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
            )
            assert (b"the same page" in block) == (fields["WARC-Type"] == "response")
            records[fields["WARC-Type"]] = fields
    assert len({fields["WARC-Record-ID"] for fields in records.values()}) == 3
    assert records["revisit"]["WARC-Refers-To"] == records["response"]["WARC-Record-ID"]
    assert (
        records["revisit"]["WARC-Refers-To-Target-URI"]
        == "https://example.org/copy/101"
    )
    assert (
        records["revisit"]["WARC-Refers-To-Date"]
        == records["response"]["WARC-Date"]
        == "2025-01-02T00:00:00Z"
    )


def test_corrupt_payload_fails_digest_check(spark, target):
    write_archive(create_pages_df(spark, PAGES[:1]), target)
    (file,) = Path(target).glob("*.warc.gz")
    # Simulate payload corruption.
    file.write_bytes(
        gzip.compress(gzip.decompress(file.read_bytes()).replace(b"same", b"sane"))
    )
    with pytest.raises(PythonException, match="does not match its digest"):
        read_archive(spark, target).collect()


def test_empty_input_creates_empty_archive(spark, target):
    write_archive(create_pages_df(spark, []), target)
    assert resolve_revisits(read_archive(spark, target)).isEmpty()
    assert restore_payloads(read_archive(spark, target)).isEmpty()


def test_job_archives_sample_pages(spark, sample_dir):
    rows = read_table_rows(sample_dir, "pages", "page_id", "url", "html")
    assert tuples(archived_pages(spark, sample_dir)) == sort_rows(
        expected_records(rows)
    )
