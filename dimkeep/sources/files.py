"""File utilities for any file system that Spark can read."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Low-cardinality columns need only a small dictionary. Names, emails and addresses overflow any
# dictionary, and falling back to plain encoding early halves the cost of writing customer rows.
_DICTIONARY_BYTES = 64 * 1024

# File systems with fast, atomic directory renames. Object stores copy each file instead.
_ATOMIC_RENAME_SCHEMES = ("file", "hdfs")


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return the writer used for all Parquet output in this library."""
    return df.write.format("parquet").option(
        "parquet.dictionary.page.size", _DICTIONARY_BYTES
    )


def enable_timestamp_statistics(spark: SparkSession) -> SparkSession:
    """Configure a private session to write timestamp min/max statistics, which Spark's default encoding lacks."""
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    return spark


class HadoopFileSystem:
    """A wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def resolve(self, path: str) -> str:
        """Return the fully qualified URI of an existing path."""
        if not self.exists(path):
            raise FileNotFoundError(path)
        return self._system.makeQualified(self._path(path)).toString()

    def can_rename_from(self, other: HadoopFileSystem) -> bool:
        """Return whether a folder on ``other`` can be moved to this file system without copying data."""
        uri = self._system.getUri()
        return (
            uri.equals(other._system.getUri())
            and uri.getScheme() in _ATOMIC_RENAME_SCHEMES
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        entries = self._system.listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def make_folder(self, folder: str) -> None:
        self._system.mkdirs(self._path(folder))

    def make_temporary_folder(self, parent: str) -> str:
        """Create a folder under ``parent`` that is deleted when the application exits."""
        folder = f"{parent}/dimkeep-{uuid.uuid4().hex}"
        self.make_folder(folder)
        self._system.deleteOnExit(self._path(folder))
        return folder

    @contextmanager
    def working_folder(self, parent: str) -> Iterator[str]:
        """Create a folder under ``parent`` that is deleted when the block exits."""
        folder = f"{parent}/work-{uuid.uuid4().hex}"
        self.make_folder(folder)
        try:
            yield folder
        finally:
            self._system.delete(self._path(folder), True)

    @contextmanager
    def kept_until_done(self, folder: str, text: str) -> Iterator[None]:
        """Write JSON text to a new file under ``folder`` and delete the file only if the block succeeds."""
        path = f"{folder}/{uuid.uuid4().hex}.json"
        self.write_new_text(path, text)
        yield
        self._system.delete(self._path(path), False)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def read_text(self, path: str, if_gone: str | None = None) -> str:
        """Read a file as text, falling back to ``if_gone``, when given, if the file no longer exists."""
        try:
            stream = self._system.open(self._path(path))
        except Py4JJavaError:
            if if_gone is None or self.exists(path):
                raise
            return if_gone
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new_text(self, path: str, text: str) -> None:
        self.write_new_bytes(path, text.encode())

    def write_new_bytes(self, path: str, content: bytes) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)
