"""Distribute this library to the executors so that Python workers can import it."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from dimkeep.sources.files import HadoopFileSystem
from dimkeep.sources.scratch import persistent_scratch_path

_distributed_app_ids: set[str] = set()


def distribute_library(spark: SparkSession) -> None:
    """Zip the library and ship it to the executors via shared storage, once per application."""
    sc = spark.sparkContext
    if sc.applicationId in _distributed_app_ids:
        return
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{persistent_scratch_path(spark, 'library')}.zip"
    fs = HadoopFileSystem(spark, path)
    fs.write_new_bytes(path, buffer.getvalue())
    sc.addPyFile(fs.resolve(path))
    _distributed_app_ids.add(sc.applicationId)
