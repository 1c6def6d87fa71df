"""Read feeds as Parquet file streams, and replay historical feeds through them."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from dimkeep.concurrency import run_concurrently
from dimkeep.plans.spec import TableSpec
from dimkeep.settings import TRIGGER_BYTES
from dimkeep.sources.files import HadoopFileSystem, parquet_writer
from dimkeep.sources.scratch import new_scratch_path, short_lived_scratch
from dimkeep.sources.warehouse import generate_load_label
from dimkeep.streaming.consumer import Consumer

MIN_DELIVERIES = 3


def read_inbox(spark: SparkSession, folder: str, feed: TableSpec) -> DataFrame:
    """Stream the files that arrive under ``<folder>/<feed name>``, including subdirectories.

    Each micro-batch reads the oldest unprocessed files, up to ``spark.dimkeep.triggerBytes`` but at least one.
    """
    reader = _create_stream_reader(spark, feed).option(
        "maxBytesPerTrigger", TRIGGER_BYTES.read(spark)
    )
    return reader.parquet(f"{folder}/{feed.name}")


def replay(consumer: Consumer, feed_dfs: Sequence[DataFrame]) -> None:
    """Backfill a consumer from historical feeds, in arrival order.

    Each feed is range-partitioned by ``received_at``, then message ID, into batches of about
    ``spark.dimkeep.triggerBytes``. These are moved one at a time to an inbox in scratch space. After each
    move the consumer resumes from its checkpoint and stops, so each batch is exactly one micro-batch.
    """
    spark = consumer.warehouse.spark
    run_id = generate_load_label()
    feeds = dict(zip(consumer.feeds, feed_dfs, strict=True))
    n_batches = max(
        MIN_DELIVERIES,
        math.ceil(
            sum(map(_get_input_size_bytes, feed_dfs)) / TRIGGER_BYTES.read(spark)
        ),
    )
    files_per_batch = math.ceil(spark.sparkContext.defaultParallelism / MIN_DELIVERIES)

    with short_lived_scratch(spark):
        staging_dir = new_scratch_path(spark, "deliveries")
        inbox_dir = new_scratch_path(spark, "inbox")
        fs = HadoopFileSystem(spark, inbox_dir)

        def stage_feed(feed: TableSpec) -> list[str]:
            """Write the feed as range-partitioned part files and return their names."""
            df = feeds[feed].selectExpr(*feed.column_names)
            feed_dir = f"{staging_dir}/{feed.name}"
            partitioned_df = df.repartitionByRange(
                n_batches * files_per_batch, "received_at", feed.column_names[0]
            )
            parquet_writer(partitioned_df).save(feed_dir)
            fs.make_folder(f"{inbox_dir}/{feed.name}")
            return [name for name in fs.names_in(feed_dir) if name.startswith("part-")]

        batches = [[] for _ in range(n_batches)]
        for feed, file_names in zip(
            feeds,
            run_concurrently(spark, *(partial(stage_feed, feed) for feed in feeds)),
        ):
            for name in file_names:
                batches[int(name.split("-")[1]) // files_per_batch].append(
                    f"{feed.name}/{name}"
                )
        streams = [
            _create_stream_reader(spark, feed).parquet(f"{inbox_dir}/{feed.name}")
            for feed in feeds
        ]
        for batch_paths in batches:
            for path in batch_paths:
                fs.move(f"{staging_dir}/{path}", f"{inbox_dir}/{path}")
            consumer.catch_up(*streams, progress=f"replay-{run_id}")


def _create_stream_reader(spark: SparkSession, feed: TableSpec) -> DataStreamReader:
    # With the default maxFileAge, Spark silently skips files over a week older than the latest file seen.
    return spark.readStream.schema(feed.schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )


def _get_input_size_bytes(rows: DataFrame) -> int:
    return sum(
        HadoopFileSystem(rows.sparkSession, path).size(unquote(path))
        for path in rows.inputFiles()
    )
