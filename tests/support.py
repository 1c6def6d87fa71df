"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from dimkeep.plans.spec import TableSpec
from dimkeep.settings import BROADCAST_BYTES, HOT_KEY_ROWS, IN_MEMORY_ROWS
from dimkeep.sources import inputs
from dimkeep.sources.files import HadoopFileSystem
from dimkeep.sources.warehouse import Warehouse

SOURCES = {spec.name: spec for spec in inputs.ALL_SOURCES}
# Fiscal year-end date for the sample tables.
CLOSING_DATE = date(2025, 12, 31)
START = datetime(2025, 10, 1, tzinfo=timezone.utc)

# Force small inputs through the large-data code paths: hot-key splitting, multi-pass processing and shuffles.
LARGE_DATA_CONF = {
    HOT_KEY_ROWS.key: 3,
    BROADCAST_BYTES.key: 0,
    IN_MEMORY_ROWS.key: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(19,4)": pa.decimal128(19, 4),
}


def make_country(country_id: int | None, **changes: object) -> dict:
    """Build a valid synthetic country record."""
    attributes = {
        "country_name": f"Land {country_id}",
        "country_subregion": "North",
        "country_region": "Isles",
    }
    return {"country_id": country_id, **attributes, **changes}


def customer(cust_id: int | None, **changes: object) -> dict:
    """Build a valid synthetic customer record with its country attributes (country 1 by default)."""
    attributes = {
        "cust_id": cust_id,
        "cust_first_name": "Ada",
        "cust_last_name": "Example",
    }
    return {**attributes, **make_country(changes.get("country_id", 1)), **changes}


def make_message(
    feed_id: int,
    cust_id: int | None,
    hour: float = 0,
    delay: float = 0,
    **changes: object,
) -> dict:
    """Build a synthetic feed record, changed ``hour`` hours after ``START`` and received ``delay`` hours later."""
    changed_at = START + timedelta(hours=hour)
    timestamps = {
        "changed_at": changed_at,
        "received_at": changed_at + timedelta(hours=delay),
    }
    return {
        "feed_id": feed_id,
        "update_id": feed_id,
        "batch_id": 1,
        **timestamps,
        **customer(cust_id, **changes),
    }


def write_table(
    path: Path, spec: TableSpec, rows: Iterable[Mapping[str, object]]
) -> None:
    """Write rows as Parquet. Missing columns are null, and keys not in the schema are ignored."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in spec.types.items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_sources(folder: Path, **tables: Iterable[Mapping[str, object]]) -> str:
    """Write a source directory and return its path. Omitted tables are empty, except stored_countries (country 1)."""
    tables = {"stored_countries": [make_country(1)], **tables}
    for name, spec in SOURCES.items():
        write_table(folder / f"{name}.parquet", spec, tables.pop(name, []))
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def query(source_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the tables in a source directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SOURCES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{source_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def tuples(rows: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in a canonical order, nulls first."""
    table = rows if isinstance(rows, pa.Table) else rows.toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def read_target_rows(
    spark: SparkSession, target: str, table: str, *columns: str
) -> list[tuple]:
    """Read a target table's rows through a new Warehouse instance."""
    return tuples(
        Warehouse(spark, target).table(table).read().selectExpr(*columns or "*")
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (False, 0) if value is None or isinstance(value, float) else (True, value)
            for value in row
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    table = actual if isinstance(actual, pa.Table) else actual.toArrow()
    assert _column_types(table) == _column_types(expected)
    actual_rows = tuples(table)
    expected_rows = tuples(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def counting_rows(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Count rows ``read`` and ``shuffled`` by tasks in the block, using a Spark event log written to ``folder``."""
    sc = spark._jsc.sc()
    jvm = spark._jvm
    counts = Counter()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield counts
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "events").read_bytes().splitlines()):
        if metrics := event.get("Task Metrics"):
            counts["read"] += metrics["Input Metrics"]["Records Read"]
            counts["shuffled"] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]


@contextmanager
def stopping_between_tables() -> Iterator[None]:
    """Inject a write failure after the first of several tables is committed, and expect the block to raise it."""
    original_write = HadoopFileSystem.write_new_text
    writes_since_pending = []

    def write_or_fail(fs: HadoopFileSystem, path: str, text: str) -> None:
        if "/_pending/" in path or writes_since_pending:
            writes_since_pending.append(path)
        if len(writes_since_pending) > 2:
            raise OSError("the disk is gone")
        original_write(fs, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="the disk is gone"
    ):
        patch.setattr(HadoopFileSystem, "write_new_text", write_or_fail)
        yield


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
