"""Deduplicated web archives (WARC 1.1): each payload is stored once, and duplicates become revisit records.

Only headers are shuffled by payload digest. Payloads stay in their page rows, and revisit payloads
are never written. An archive is a directory of ``.warc.gz`` files, with one gzip member per record,
plus a Parquet manifest, ``files``. Files missing from the manifest are not part of the archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import itertools
import uuid
from collections.abc import Iterator, Mapping
from datetime import datetime, timezone
from functools import partial
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from dimkeep.llm.runtime import (
    SLICE_BYTES,
    Columns,
    create_file,
    map_partitions,
    create_output_dir,
    open_file,
)
from dimkeep.operators.grouping import aggregate
from dimkeep.operators.skew import lookup_join
from dimkeep.sources.files import HadoopFileSystem
from dimkeep.sources.scratch import materialize

# Standard WARC profile URI for revisits identified by payload digest.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_TYPES = {
    "page_id": "bigint",
    "url": "string",
    "record_id": "string",
    "record_type": "string",
    "original_record": "string",
    "payload_digest": "string",
    "payload": "binary",
    "file": "string",
}
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_GZIP_LEVEL = 3

# Join weight of a row containing a full payload, relative to a typical row.
_PAYLOAD_ROW_WEIGHT = 10


def write_archive(
    pages: DataFrame,
    folder: str,
    min_dedup_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = 1 << 30,
) -> None:
    """Write one WARC record per row (``page_id``, ``url``, ``html``) to a new or empty directory.

    Payloads of at least ``min_dedup_bytes`` are deduplicated: the page with the largest id becomes the
    response record and the others become revisits. All headers are generated, and dated ``captured_at``
    (default: now). A file is closed once it reaches ``file_bytes``; pages are never split across records.

    Null ``html`` is treated as an empty payload. A null or empty ``url`` is written as ``about:blank``,
    and whitespace and other characters invalid in a header are percent-encoded. Null ids sort lowest.
    Rows with the same id and payload each get a record of the same type. Other columns are ignored,
    and empty input produces an archive with no files.
    """
    folder = create_output_dir(pages.sparkSession, folder)
    captures = pages.selectExpr(
        "CAST(page_id AS bigint) AS page_id",
        "CAST(url AS string) AS url",
        "CAST(coalesce(CAST(html AS string), '') AS binary) AS payload",
    ).selectExpr(
        "*",
        "unhex(sha1(payload)) AS digest",
        "coalesce(CAST(page_id AS string), '') AS page_key",
    )
    revisits = _find_revisits(
        captures.filter(f"length(payload) >= {min_dedup_bytes}").drop("payload")
    )
    records = lookup_join(captures, revisits, ["page_key", "digest"]).drop("page_key")
    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_files, folder=folder, date=date, file_bytes=file_bytes
    )
    map_partitions(
        records, write_partition, "file string, n_records bigint, n_bytes bigint"
    ).write.parquet(f"{folder}/files")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The response and revisit records of an archive. A payload that does not match its digest is an error.

    The columns are ``page_id``, ``url``, ``record_id``, ``record_type``, ``original_record`` (null
    for a response), ``payload_digest`` (base32), ``payload`` (null for a revisit) and ``file``.
    """
    folder = HadoopFileSystem(spark, folder).resolve(folder)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    manifest = (
        spark.read.schema("file string")
        .parquet(f"{folder}/files")
        .repartition(n_partitions, "file")
    )
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _RECORD_TYPES.items()
    )
    return map_partitions(manifest, partial(_read_files, folder=folder), schema)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return record headers with ``payload_bytes`` (full payload size) and ``refers_to`` (original page id).

    For a revisit, both come from its response record and are null if that record is missing from the input.
    """
    records_with_size = records.withColumn(
        "payload_bytes", length("payload").cast("bigint")
    )
    headers = materialize(records_with_size.drop("payload"), "records")
    responses = headers.filter("record_type = 'response'")
    originals = aggregate(
        responses,
        ["record_id AS original_record"],
        refers_to="max(page_id)",
        payload_bytes="max(payload_bytes)",
    )
    revisits = headers.filter("record_type = 'revisit'").drop("payload_bytes")
    return responses.unionByName(
        lookup_join(revisits, originals, ["original_record"]), allowMissingColumns=True
    )


def restore_payloads(records: DataFrame) -> DataFrame:
    """Return the records with each revisit's ``payload`` filled in from a response with the same digest.

    The records may come from multiple archives. A revisit's payload stays null if no response matches.
    """
    records = materialize(records, "records")
    responses = records.filter("record_type = 'response'")
    revisits = records.filter("record_type = 'revisit'").drop("payload")
    revisit_digests = materialize(
        revisits.select("payload_digest").distinct(), "digests"
    )
    originals = lookup_join(
        responses.select("payload_digest", "payload"),
        revisit_digests,
        ["payload_digest"],
        "left_semi",
    )
    payloads = aggregate(originals, ["payload_digest"], payload="first(payload)")
    return responses.unionByName(
        lookup_join(
            revisits, payloads, ["payload_digest"], row_weight=_PAYLOAD_ROW_WEIGHT
        )
    )


def _find_revisits(headers: DataFrame) -> DataFrame:
    """Return ``page_key``, ``digest`` and ``original`` for each capture that duplicates a stored payload."""
    headers = materialize(headers, "headers")
    originals = aggregate(
        headers, ["digest"], original="max(struct(page_id, url))", n_captures="count(*)"
    )
    duplicates = lookup_join(
        headers, originals.filter("n_captures > 1"), ["digest"], "inner"
    )
    revisits = duplicates.filter("NOT page_id <=> original.page_id").select(
        "page_key", "digest", "original"
    )
    return materialize(revisits.distinct(), "revisits")


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, file_bytes: int
) -> Iterator[Columns]:
    slices = (
        batch.slice(offset, 256)
        for batch in batches
        for offset in range(0, batch.num_rows, 256)
    )
    gzip_members = (
        _build_page_record(page, date) for rows in slices for page in rows.to_pylist()
    )
    for first_member in gzip_members:
        file_id, n_records = uuid.uuid4(), 0
        name = f"pages-{file_id.hex}.warc.gz"
        with create_file(f"{folder}/{name}") as file:
            n_bytes = file.write(_build_warcinfo_record(name, file_id, date))
            for member in itertools.chain([first_member], gzip_members):
                n_records, n_bytes = n_records + 1, n_bytes + file.write(member)
                if n_bytes >= file_bytes:
                    break
        yield {"file": [name], "n_records": [n_records], "n_bytes": [n_bytes]}


def _build_warcinfo_record(name: str, file_id: uuid.UUID, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{file_id.urn}>",
        "WARC-Date": date,
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        fields, b"software: dimkeep\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: Mapping, date: str) -> bytes:
    digest = base64.b32encode(page["digest"]).decode()
    original = page["original"]
    uri, record_id = _derive_uri_and_record_id(page, digest, date)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(page["payload"])
    if not original:
        return _build_gzip_member(fields, http_header + page["payload"])
    fields["WARC-Refers-To-Target-URI"], fields["WARC-Refers-To"] = (
        _derive_uri_and_record_id(original, digest, date)
    )
    return _build_gzip_member(
        fields | {"WARC-Refers-To-Date": date, "WARC-Profile": _REVISIT_PROFILE},
        http_header,
    )


def _derive_uri_and_record_id(page: Mapping, digest: str, date: str) -> tuple[str, str]:
    """Return a page's target URI and a deterministic record id, which revisits can derive without a lookup."""
    uri = quote(page["url"] or "about:blank", safe=punctuation)
    name = f"{uri} {date} {digest} {page['page_id']}"
    return uri, f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _build_gzip_member(fields: Mapping[str, object], block: bytes) -> bytes:
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n"
    return gzip.compress(
        b"".join([header.encode(), block, b"\r\n\r\n"]), _GZIP_LEVEL, mtime=0
    )


def _read_files(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[Columns]:
    for name in (name for batch in batches for name in batch["file"].to_pylist()):
        with open_file(f"{folder}/{name}") as file:
            rows, n_bytes = [], 0
            for fields, block in _parse_records(
                io.BufferedReader(pa.CompressedInputStream(file, "gzip"), SLICE_BYTES)
            ):
                if fields["warc-type"] in ("response", "revisit"):
                    rows.append(_record_to_row(fields, block) | {"file": name})
                    n_bytes += len(block)
                if n_bytes >= SLICE_BYTES:
                    yield {
                        column: [row[column] for row in rows]
                        for column in _RECORD_TYPES
                    }
                    rows, n_bytes = [], 0
            yield {column: [row[column] for row in rows] for column in _RECORD_TYPES}


def _parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields (with lowercased names) and content block."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a record, found {version[:40]!r}")
        fields = {}
        while line := stream.readline().rstrip():
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {fields['warc-record-id']} is cut off")
        yield fields, block


def _record_to_row(fields: Mapping[str, str], block: bytes) -> dict[str, object]:
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    payload = None
    if fields["warc-type"] == "response":
        payload = block.partition(b"\r\n\r\n")[2]
        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(
                f"the payload of record {fields['warc-record-id']} does not match its digest"
            )
    return {
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "url": fields["warc-target-uri"],
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "original_record": fields.get("warc-refers-to"),
        "payload_digest": digest,
        "payload": payload,
    }
