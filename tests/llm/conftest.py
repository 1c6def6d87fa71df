from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from dimkeep.llm.blocks import BLOCK_BYTES
from dimkeep.llm.components import EDGES_PER_TASK
from dimkeep.llm.repeats import HOT_ANCHOR_THRESHOLD
from tests.support import LARGE_DATA_CONF, settings


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder that holds the tokenizers' files",
            pytrace=False,
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_dir: Path) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture
def many_blocks(spark: SparkSession) -> Iterator[None]:
    """Lower the size thresholds so small test inputs exercise the large-scale code paths."""
    small_task_conf = {
        BLOCK_BYTES.key: 12_000,
        HOT_ANCHOR_THRESHOLD.key: 4,
        EDGES_PER_TASK.key: 60,
    }
    with settings(
        spark,
        LARGE_DATA_CONF
        | small_task_conf
        | {"spark.sql.execution.arrow.maxRecordsPerBatch": 50},
    ):
        yield
