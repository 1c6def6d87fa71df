"""Shared helpers for running Python on executors: code distribution, input batching and file I/O."""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dimkeep.llm.arrays import lengths_to_offsets, run_starts
from dimkeep.sources.files import HadoopFileSystem
from dimkeep.sources.shipping import distribute_library

Columns = Mapping[str, object]

# Process texts in slices of roughly this size so that a task's arrays fit in the CPU cache.
SLICE_BYTES = 1 << 20

_CLEAN_TEXT_SQL = "coalesce(make_valid_utf8(CAST(text AS string)), '')"


def select_corpus_texts(documents: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select only ``doc_id``, ``text`` and the SQL expressions in ``extra_exprs``.

    Null texts become empty strings, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    return documents.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", f"{_CLEAN_TEXT_SQL} AS text", *extra_exprs
    )


class OutputSchema:
    """The output schema of a Python transform, declared once for both Spark and Arrow."""

    def __init__(self, spark: SparkSession, columns: str) -> None:
        distribute_library(spark)
        self.fields = StructType.fromDDL(columns)
        self._schema = to_arrow_schema(self.fields)

    def table(self, batches: Iterable[Columns]) -> pa.Table:
        """Concatenate batches (mappings from column name to values) into an Arrow table with this schema."""
        tables = [
            pa.table({name: batch[name] for name in self._schema.names}, self._schema)
            for batch in batches
        ]
        return pa.concat_tables(tables) if tables else self._schema.empty_table()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    columns: str,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of non-empty record batches."""
    schema = OutputSchema(df.sparkSession, columns)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for result in func(batch for batch in batches if batch.num_rows):
            yield from schema.table([result]).to_batches()

    return df.mapInArrow(process_partition, schema.fields)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], columns: str
) -> DataFrame:
    """Apply ``func`` to row slices containing roughly ``SLICE_BYTES`` of ``text``. Texts are never split."""
    return map_partitions(
        df,
        lambda batches: (
            func(rows) for batch in batches for rows in iter_text_slices(batch)
        ),
        columns,
    )


def apply_text_udf(
    documents: DataFrame, func: Callable[[pa.Array], np.ndarray], data_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF to the ``text`` column, cleaned as in :func:`select_corpus_texts`."""
    distribute_library(documents.sparkSession)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    func(rows["text"])
                    for rows in iter_text_slices(pa.record_batch({"text": texts}))
                ]
            )
        )

    return arrow_udf(process_batch, data_type)(expr(_CLEAN_TEXT_SQL))


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Iterable[Columns]], columns: str
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group. The caller must ensure group sizes are bounded."""
    schema = OutputSchema(df.sparkSession, columns)
    return df.groupBy(key).applyInArrow(
        lambda group: schema.table(func(group)), schema.fields
    )


def iter_text_slices(
    rows: pa.RecordBatch | pa.Table, n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch | pa.Table]:
    """Yield consecutive row slices, each with at most ``n_bytes`` of ``text`` excluding its last row."""
    byte_offsets = lengths_to_offsets(np.asarray(pc.binary_length(rows["text"])))[:-1]
    starts = run_starts(byte_offsets // n_bytes).tolist()
    for start, stop in zip(starts, [*starts[1:], rows.num_rows]):
        yield rows.slice(start, stop - start)


class VocabularyFile:
    """A tokenizer file broadcast to the executors. Instances are compared by content."""

    MAX_BYTES = 256 << 20

    def __init__(self, spark: SparkSession, path: str) -> None:
        if os.path.getsize(path) > self.MAX_BYTES:
            raise ValueError(f"{path} is too large to be a tokenizer's vocabulary")
        content = Path(path).read_bytes()
        self._digest = hashlib.sha256(content).digest()
        self._content = spark.sparkContext.broadcast(content)

    def read(self) -> bytes:
        return self._content.value

    def __eq__(self, other: object) -> bool:
        return isinstance(other, VocabularyFile) and self._digest == other._digest

    def __hash__(self) -> int:
        return hash(self._digest)


def create_output_dir(spark: SparkSession, folder: str) -> str:
    """Create an output directory and return its URI. If it already exists, it must be empty."""
    fs = HadoopFileSystem(spark, folder)
    if fs.names_in(folder):
        raise FileExistsError(f"{folder} is not empty")
    fs.make_folder(folder)
    return fs.resolve(folder)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically from a task, so that the task can be safely retried."""
    fs, path = _resolve_filesystem(uri)
    parent_dir, _, name = path.rpartition("/")
    temp_path = f"{parent_dir}/.{name}.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=SLICE_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file from a task for random-access reads."""
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[pafs.FileSystem, str]:
    # Hadoop does not escape the paths in its URIs, so local paths must bypass URI parsing.
    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
