"""Check that streaming results are unaffected by micro-batch boundaries and failures between writes."""

import os
import random
from concurrent.futures import ThreadPoolExecutor
from operator import itemgetter
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from dimkeep import Table, Warehouse
from dimkeep.jobs import streams, streams_sql
from dimkeep.jobs.run import JobRun
from dimkeep.settings import TRIGGER_BYTES
from dimkeep.sources.inputs import CUSTOMER_FEED, DEMOGRAPHICS_FEED
from dimkeep.streaming.consumer import MicroBatch
from dimkeep.streaming.demographics import DemographicsJoin
from dimkeep.streaming.inbox import read_inbox
from dimkeep.streaming.routing import RowRouter
from dimkeep.streaming.upserts import CustomerUpserts
from tests.support import (
    CLOSING_DATE,
    assert_same_rows,
    customer,
    make_message,
    query,
    settings,
    read_target_rows,
    tuples,
    write_sources,
    write_table,
)

# job -> (reference SQL, whether it requires an ordered feed, last table written in each micro-batch)
JOBS = {
    streams.stream_validate_customers: (
        streams_sql.ROUTED_ROWS,
        False,
        "quarantined_feed",
    ),
    streams.stream_upsert_customers: (streams_sql.CURRENT_CUSTOMERS, False, "customer"),
    streams.stream_violation_windows: (
        streams_sql.HOURLY_QUALITY,
        False,
        "hourly_quality",
    ),
    streams.stream_join_demographics: (
        streams_sql.ROWS_WITH_DEMOGRAPHICS,
        False,
        "matched_rows",
    ),
    streams.stream_country_dimension: (
        streams_sql.COUNTRY_VARIANTS,
        True,
        "refused_country_variants",
    ),
    streams.stream_key_guard: (streams_sql.INSERT_OUTCOMES, True, "refused_inserts"),
}


def split_feed(source_dir, feed, ordered):
    """Split the feed into two parts, with some rows from the first redelivered in the second."""
    rng = random.Random(1)
    rows = query(source_dir, f"FROM {feed.name}").to_pylist()
    rng.shuffle(rows)
    if ordered:
        rows.sort(key=itemgetter("received_at", feed.column_names[0]))
    return rows[:100], rows[100:] + rng.sample(rows[:100], 30)


@pytest.fixture(scope="module")
def interrupted_runs(spark, awkward_dir, tmp_path_factory):
    """Run each job, fail its second micro-batch before the last write, then restart it.

    Return a mapping from each job to a future of its (result, target directory).
    """
    failing_dirs = set()
    original_publish = Table.publish

    def publish_or_fail_once(table, *args, **kwargs):
        if table.folder in failing_dirs:
            failing_dirs.remove(table.folder)
            raise OSError("the disk is gone")
        original_publish(table, *args, **kwargs)

    def run_with_restart(job, base_dir):
        _, ordered, last_table = JOBS[job]
        job_dirs = {
            "target_dir": str(base_dir / "target"),
            "inbox_dir": str(base_dir / "inbox"),
        }

        def write_feed_part(part_index):
            for feed in (CUSTOMER_FEED, DEMOGRAPHICS_FEED):
                rows = split_feed(awkward_dir, feed, ordered)[part_index]
                write_table(
                    base_dir / "inbox" / feed.name / f"{part_index}.parquet", feed, rows
                )

        write_feed_part(0)
        job(spark, awkward_dir, **job_dirs)
        write_feed_part(1)
        failing_dirs.add(str(base_dir / "target" / last_table))
        with pytest.raises(StreamingQueryException, match="the disk is gone"):
            job(spark, awkward_dir, **job_dirs)
        return job(spark, awkward_dir, **job_dirs), job_dirs["target_dir"]

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(len(JOBS)) as pool:
        patch.setattr(Table, "publish", publish_or_fail_once)
        return {
            job: pool.submit(run_with_restart, job, tmp_path_factory.mktemp("stream"))
            for job in JOBS
        }


@pytest.mark.parametrize("job", JOBS)
def test_result_is_unaffected_by_redelivery_and_mid_batch_failure(
    interrupted_runs, awkward_dir, job
):
    result, _ = interrupted_runs[job].result()
    assert_same_rows(result, query(awkward_dir, JOBS[job][0]))


@pytest.mark.parametrize(
    ("job", "table", "source", "key", "inserted"),
    [
        (
            streams.stream_key_guard,
            "customer",
            "stored_customers",
            "cust_id",
            "verdict = 'inserted'",
        ),
        (
            streams.stream_country_dimension,
            "country",
            "stored_countries",
            "country_id",
            "status = 'inserted'",
        ),
    ],
)
def test_new_dimension_keys_are_inserted_exactly_once(
    spark, interrupted_runs, awkward_dir, job, table, source, key, inserted
):
    result, target = interrupted_runs[job].result()
    new_keys = tuples(result.filter(inserted).select(key))
    existing_keys = tuples(query(awkward_dir, f"SELECT {key} FROM {source}"))
    assert new_keys and read_target_rows(spark, target, table, key) == sorted(
        {*existing_keys, *new_keys}
    )


def test_message_files_have_timestamp_statistics_for_data_skipping(
    spark, interrupted_runs
):
    _, target = interrupted_runs[streams.stream_country_dimension].result()
    table = Warehouse(spark, target).table("country_mentions")

    def read_min_max_flags():
        footers = [
            pq.read_metadata(urlparse(path).path) for path in table.read().inputFiles()
        ]
        column_index = table.spec.column_names.index("received_at")
        return {
            footer.row_group(0).column(column_index).statistics.has_min_max
            for footer in footers
            if footer.num_rows
        }

    assert read_min_max_flags() == {True}
    table.publish(None)
    table.compact("received_at")
    assert (read_min_max_flags(), len(table.loads)) == ({True}, 2)
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == "INT96"


def test_small_upserts_are_buffered_and_visible_before_merge(spark, tmp_path, target):
    sources = write_sources(
        tmp_path, stored_customers=[customer(1, cust_city="Old"), customer(2)]
    )
    table = JobRun(spark, sources, target).customers(with_lineage=True)
    consumer = CustomerUpserts(table, CLOSING_DATE, merge_share=1000)
    for i, row in enumerate(
        [
            make_message(1, 1, hour=5, cust_city="New"),
            make_message(2, 1, cust_city="Late"),
        ]
    ):
        write_table(
            Path(tmp_path, "inbox", "customer_feed", f"{i}.parquet"),
            CUSTOMER_FEED,
            [row],
        )
        consumer.catch_up(read_inbox(spark, str(tmp_path / "inbox"), CUSTOMER_FEED))
    assert tuples(consumer.result().select("cust_id", "cust_city")) == [
        (1, "New"),
        (2, None),
    ]
    assert read_target_rows(spark, target, "customer", "cust_id", "cust_city") == [
        (1, "Old"),
        (2, None),
    ]
    consumer.settle()
    assert read_target_rows(spark, target, "customer", "cust_id", "cust_city") == [
        (1, "New"),
        (2, None),
    ]


def test_stream_resumes_after_backfill_and_ingests_files_with_old_mtime(
    spark, tmp_path, target
):
    sources = write_sources(tmp_path, customer_feed=[make_message(1, 1)])
    streams.stream_validate_customers(spark, sources, target)
    run = JobRun(spark, sources, target)
    inbox = tmp_path / "inbox"
    write_table(
        inbox / "customer_feed" / "new.parquet",
        CUSTOMER_FEED,
        [make_message(1, 1), make_message(2, 2)],
    )
    write_table(tmp_path / "old.parquet", CUSTOMER_FEED, [make_message(3, None)])
    os.utime(tmp_path / "old.parquet", (1, 1))

    router = RowRouter(run.warehouse, run.validator())
    streaming_query = router.start(
        read_inbox(spark, str(inbox), CUSTOMER_FEED), every="100 milliseconds"
    )
    try:
        streaming_query.processAllAvailable()
        (tmp_path / "old.parquet").rename(inbox / "customer_feed" / "old.parquet")
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert tuples(router.result().select("feed_id", "destination")) == [
        (1, "clean"),
        (2, "clean"),
        (3, "quarantine"),
    ]


def test_row_validation_supports_streaming_dataframes(spark, tmp_path, as_if_large):
    write_table(
        tmp_path / "inbox/customer_feed/1.parquet",
        CUSTOMER_FEED,
        [make_message(1, 1), make_message(2, 2, country_id=9)],
    )
    validator = JobRun(spark, write_sources(tmp_path)).validator()
    validated_df = validator.judge(
        read_inbox(spark, str(tmp_path / "inbox"), CUSTOMER_FEED)
    )
    writer = validated_df.writeStream.option(
        "checkpointLocation", str(tmp_path / "progress")
    )
    writer.trigger(availableNow=True).start(str(tmp_path / "judged")).awaitTermination()
    result = spark.read.parquet(str(tmp_path / "judged")).select("feed_id", "broken")
    assert tuples(result) == [(1, ""), (2, "FK_CUSTOMER_COUNTRY")]


def test_late_arrivals_are_written_to_late_rows_table(
    spark, interrupted_runs, awkward_dir
):
    _, target = interrupted_runs[streams.stream_violation_windows].result()
    late_rows_sql = "SELECT DISTINCT feed_id FROM customer_feed WHERE received_at > changed_at + INTERVAL 72 HOURS"
    assert (
        read_target_rows(spark, target, "late_rows", "feed_id")
        == tuples(query(awkward_dir, late_rows_sql))
        != []
    )


def test_backlog_is_split_into_micro_batches_that_prune_loads_by_time_range(
    spark, tmp_path, target
):
    for hour in range(30):
        write_table(
            tmp_path / f"inbox/customer_feed/{hour}.parquet",
            CUSTOMER_FEED,
            [make_message(hour, hour, hour)],
        )
    run = JobRun(spark, write_sources(tmp_path), target)
    router = RowRouter(run.warehouse, run.validator())
    with settings(spark, {TRIGGER_BYTES.key: 1}):
        router.catch_up(read_inbox(spark, str(tmp_path / "inbox"), CUSTOMER_FEED))
    clean_table = Warehouse(spark, target).table("clean_feed")
    assert (len(clean_table.loads), clean_table.read().count()) == (30, 30)

    for hour, n_loads_scanned, n_new_rows in ((30, 0, 1), (7, 1, 0)):
        write_table(
            tmp_path / f"next-{hour}.parquet",
            CUSTOMER_FEED,
            [make_message(hour, hour, hour)],
        )
        batch = MicroBatch(
            spark.read.parquet(str(tmp_path / f"next-{hour}.parquet")), "next"
        )
        new_df = batch.unseen("feed_id", [clean_table])
        assert (
            sum(clean_table.folder in path for path in new_df.inputFiles()),
            new_df.count(),
        ) == (n_loads_scanned, n_new_rows)


def test_backfill_is_split_by_size_even_with_identical_arrival_times(
    spark, tmp_path, target
):
    sources = write_sources(
        tmp_path,
        customer_feed=[
            make_message(feed_id, feed_id % 7) for feed_id in range(99, -1, -1)
        ],
    )
    with settings(
        spark,
        {
            TRIGGER_BYTES.key: (tmp_path / "customer_feed.parquet").stat().st_size // 5
            + 1
        },
    ):
        outcomes_df = streams.stream_key_guard(spark, sources, target)
    assert_same_rows(outcomes_df, query(sources, streams_sql.INSERT_OUTCOMES))
    rejects_table = Warehouse(spark, target).table("refused_inserts")
    assert len(rejects_table.loads) == 5 and all(
        rejects_table.read_load(load.label).count() <= 25
        for load in rejects_table.loads
    )


def test_streaming_join_reports_rows_as_unmatched_until_update_arrives(
    spark, tmp_path, warehouse
):
    write_table(
        tmp_path / "inbox/customer_feed/1.parquet",
        CUSTOMER_FEED,
        [make_message(1, 1), make_message(2, 2)],
    )
    write_table(
        tmp_path / "update.parquet",
        DEMOGRAPHICS_FEED,
        [make_message(9, 2, hour=1, delay=500)],
    )
    (tmp_path / "inbox/demographics_feed").mkdir()
    join = DemographicsJoin(warehouse)
    streaming_query = join.start(
        *(read_inbox(spark, str(tmp_path / "inbox"), feed) for feed in join.feeds),
        every="1 second",
    )
    try:
        streaming_query.processAllAvailable()
        assert tuples(join.result().select("feed_id", "update_id")) == [
            (1, None),
            (2, None),
        ]
        (tmp_path / "update.parquet").rename(
            tmp_path / "inbox/demographics_feed/1.parquet"
        )
        streaming_query.processAllAvailable()
        assert tuples(join.result().select("feed_id", "update_id")) == [
            (1, None),
            (2, 9),
        ]
    finally:
        streaming_query.stop()
