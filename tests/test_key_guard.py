"""Check that UniqueKeyInserter limits rows scanned and gives consistent outcomes for edge-case batches and tables."""

import pytest

from dimkeep.jobs.run import JobRun
from dimkeep.sources.inputs import CUSTOMER_FEED
from dimkeep.streaming.consumer import MicroBatch
from dimkeep.streaming.inbox import read_inbox
from dimkeep.streaming.routing import UniqueKeyInserter
from tests.support import (
    LARGE_DATA_CONF,
    counting_rows,
    customer,
    make_message,
    settings,
    tuples,
    write_sources,
    write_table,
)

NO_AUTO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


def create_inserter(spark, folder, stored_ids):
    sources = write_sources(folder, stored_customers=map(customer, stored_ids))
    return UniqueKeyInserter(
        JobRun(spark, sources, str(folder / "target")).customers(with_lineage=True)
    )


def process_micro_batch(inserter, folder, messages):
    """Process the messages as a single micro-batch and return them as a DataFrame."""
    spark = inserter.warehouse.spark
    path = folder / f"inbox/customer_feed/{len(inserter.refused.loads)}.parquet"
    write_table(path, CUSTOMER_FEED, messages)
    inserter.catch_up(read_inbox(spark, str(folder / "inbox"), CUSTOMER_FEED))
    return spark.read.parquet(str(path))


def test_large_micro_batch_scans_rows_twice_keys_twice_and_stored_ids_once(
    spark, tmp_path
):
    n_stored, n_messages = 3000, 1000
    inserter = create_inserter(spark, tmp_path, range(n_stored))
    with settings(spark, NO_AUTO_BROADCAST):
        process_micro_batch(inserter, tmp_path, [make_message(-1, -1)])
        with counting_rows(spark, tmp_path) as row_counts:
            process_micro_batch(
                inserter,
                tmp_path,
                [make_message(i, 5 * i, hour=1) for i in range(n_messages)],
            )
    assert row_counts["read"] == pytest.approx(4 * n_messages + n_stored, abs=10)


def test_only_small_micro_batch_filters_stored_ids_with_broadcast_semi_join(
    spark, tmp_path, capsys
):
    inserter = create_inserter(spark, tmp_path, [1])
    batch = MicroBatch(
        process_micro_batch(inserter, tmp_path, [make_message(1, 1)]), "next"
    )
    inserter._verdicts(batch).explain()
    assert "LeftSemi, BuildRight" in capsys.readouterr().out
    with settings(spark, NO_AUTO_BROADCAST):
        inserter._verdicts(batch).explain()
    assert "LeftSemi" not in capsys.readouterr().out


@pytest.mark.parametrize("strategy", [{}, LARGE_DATA_CONF], ids=["small", "large"])
def test_duplicates_null_ids_and_empty_batches_produce_correct_outcomes_and_spans(
    spark, tmp_path, strategy
):
    first = [
        make_message(1, 1),
        make_message(2, 2, hour=3),
        make_message(3, 2, hour=1, delay=1),
        make_message(4, None, hour=9),
    ]
    batches = [
        [*first, first[2], make_message(None, 9, hour=-5)],
        [],
        [*first, make_message(5, 2, hour=10), make_message(6, 3)],
    ]
    inserter = create_inserter(spark, tmp_path, [1])
    with settings(spark, strategy):
        batch_dfs = [
            process_micro_batch(inserter, tmp_path, messages) for messages in batches
        ]
    assert tuples(inserter.result()) == [
        (1, 1, "stored_key", None),
        (2, 2, "repeated_key", 3),
        (3, 2, "inserted", None),
        (4, None, "invalid", None),
        (5, 2, "repeated_key", 3),
        (6, 3, "inserted", None),
    ]
    assert [load.spans for load in inserter.refused.loads] == [
        MicroBatch(df, "scanned").spans for df in batch_dfs
    ]


def test_redelivered_messages_are_deduplicated_after_table_rewrite(spark, tmp_path):
    inserter = create_inserter(spark, tmp_path, [1])
    process_micro_batch(inserter, tmp_path, [make_message(1, 2)])
    inserter.customers.replace(inserter.customers.read())
    for consumer in (inserter, UniqueKeyInserter(inserter.customers)):
        process_micro_batch(
            consumer, tmp_path, [make_message(1, 2), make_message(2, 2, hour=1)]
        )
        assert tuples(consumer.result()) == [
            (1, 2, "inserted", None),
            (2, 2, "repeated_key", 1),
        ]
