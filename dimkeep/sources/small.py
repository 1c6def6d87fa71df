"""Conversions between DataFrames and Python lists, for small datasets only."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dimkeep.settings import IN_MEMORY_ROWS


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from local rows. Using Arrow avoids a Python worker and preserves size statistics."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_if_small(df: DataFrame) -> list[Row] | None:
    """Collect all rows, or return None if the row count exceeds ``spark.dimkeep.inMemoryRows``."""
    max_rows = IN_MEMORY_ROWS.read(df.sparkSession)
    rows = df.take(max_rows + 1)
    return rows if len(rows) <= max_rows else None
