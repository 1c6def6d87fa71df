"""Scratch space in the shared directory configured by ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from dimkeep.sources.files import HadoopFileSystem, parquet_writer

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scratch_dir_by_application: dict[tuple[str, str], str] = {}
_scoped_scratch_dir: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to the temp directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage. By default, its data is kept until the application exits."""
    return f"{_scoped_scratch_dir.get() or _application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def persistent_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Like :func:`new_scratch_path`, but exempt from :func:`short_lived_scratch` cleanup."""
    return f"{_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit. Intended for long-running applications."""
    app_dir = _application_folder(spark)
    with HadoopFileSystem(spark, app_dir).working_folder(app_dir) as scoped_dir:
        token = _scoped_scratch_dir.set(scoped_dir)
        try:
            yield
        finally:
            _scoped_scratch_dir.reset(token)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage. The result survives executor loss.

    Writing to Parquet also gives the optimizer accurate size statistics and enables column pruning.
    """
    return materialize_at(df, new_scratch_path(df.sparkSession, prefix))


def materialize_at(df: DataFrame, path: str) -> DataFrame:
    """Like :func:`materialize`, but write to a given path from :func:`new_scratch_path`."""
    parquet_writer(df).save(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _application_folder(spark: SparkSession) -> str:
    base_dir = get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, base_dir)
    if cache_key not in _scratch_dir_by_application:
        _scratch_dir_by_application[cache_key] = HadoopFileSystem(
            spark, base_dir
        ).make_temporary_folder(base_dir)
    return _scratch_dir_by_application[cache_key]
