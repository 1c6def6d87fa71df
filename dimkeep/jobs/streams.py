"""Streaming job entry points.

With ``inbox_dir``, a job incrementally processes the Parquet files added to
``<inbox_dir>/<feed name>`` since its last run on that target, then stops. Without it, the job
backfills by replaying the recorded feed in several batches, stopping and resuming between
them. In both modes it returns the cumulative result of all data processed so far.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dimkeep.jobs.run import JobRun
from dimkeep.streaming.consumer import Consumer
from dimkeep.streaming.countries import CountryCollector
from dimkeep.streaming.demographics import DemographicsJoin
from dimkeep.streaming.inbox import read_inbox, replay
from dimkeep.streaming.monitoring import QualityMonitor
from dimkeep.streaming.routing import UniqueKeyInserter, RowRouter
from dimkeep.streaming.upserts import CustomerUpserts


def stream_validate_customers(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Validate incoming customer rows and route each to the clean or quarantine table exactly once.

    Writes ``clean_feed`` and ``quarantined_feed``. Returns each message with its rule violations
    (``broken``) and ``destination``.
    """
    run = JobRun(spark, source_dir, target_dir, as_of)
    return _consume(run, RowRouter(run.warehouse, run.validator()), inbox_dir)


def stream_upsert_customers(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Upsert the latest valid row per customer; a late-arriving older row never overwrites a newer one.

    Returns the ``customer`` table, with the ``feed_id`` and ``changed_at`` of each row's source message.
    """
    run = JobRun(spark, source_dir, target_dir, as_of)
    upserts = CustomerUpserts(run.customers(with_lineage=True), run.as_of)
    return _consume(run, upserts, inbox_dir).drop("received_at")


def stream_country_dimension(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Insert new countries into the dimension and report conflicting variants.

    Appends to ``country`` and writes rejected variants to ``refused_country_variants``. Returns each
    variant with its ``status``: stored, inserted, conflict or invalid.
    """
    run = JobRun(spark, source_dir, target_dir)
    return _consume(run, CountryCollector(run.countries()), inbox_dir)


def stream_violation_windows(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Count invalid rows per hourly event-time window, tracking rows over 72 hours late separately.

    Writes late rows to ``late_rows`` and returns the counts, which are stored in ``hourly_quality``.
    """
    run = JobRun(spark, source_dir, target_dir, as_of)
    return _consume(run, QualityMonitor(run.warehouse, run.validator()), inbox_dir)


def stream_key_guard(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Enforce the primary key on an insert-only stream by accepting only the first valid row per key.

    Appends to ``customer`` and ``refused_inserts``. Returns each message with its ``verdict``: inserted,
    invalid, stored_key or repeated_key. A repeated_key row also references the message that inserted the key.
    """
    run = JobRun(spark, source_dir, target_dir, as_of)
    return _consume(
        run, UniqueKeyInserter(run.customers(with_lineage=True), run.as_of), inbox_dir
    )


def stream_join_demographics(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Join customer rows to demographics updates within one day of event time, however late they arrive.

    Returns ``matched_rows``, with one row per matched pair, plus the rows of ``unmatched_on_arrival``
    that no later update has matched.
    """
    run = JobRun(spark, source_dir, target_dir)
    return _consume(run, DemographicsJoin(run.warehouse), inbox_dir)


def _consume(run: JobRun, consumer: Consumer, inbox_dir: str | None) -> DataFrame:
    if inbox_dir is None:
        replay(consumer, [run.read(feed) for feed in consumer.feeds])
    else:
        consumer.catch_up(
            *(read_inbox(run.spark, inbox_dir, feed) for feed in consumer.feeds)
        )
    consumer.settle()
    return consumer.result()
