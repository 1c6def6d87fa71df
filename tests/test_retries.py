"""Check that multi-table jobs neither lose nor duplicate rows across failures, retries and incremental loads."""

import pytest

from dimkeep.jobs import appends, merges, quality
from tests.support import (
    make_message,
    stopping_between_tables,
    read_target_rows,
    write_sources,
)


def make_delivery(delivery_id):
    """Build the source rows for one delivery.

    The feed has one valid, one repairable and one unrepairable message in two batches.
    The CSV file has one malformed line.
    """
    base_id = 10 * delivery_id
    feed = [
        make_message(base_id + 1, base_id + 1, batch_id=base_id),
        make_message(
            base_id + 2, base_id + 2, batch_id=base_id + 1, cust_gender="female"
        ),
        make_message(base_id + 3, None, batch_id=base_id + 1),
    ]
    # Synthetic data; the last line is deliberately truncated.
    raw_lines = ["CUST_ID,...", f"{base_id},Ada,Example,,,,,,,,1,,,,", f"{base_id},Ada"]
    lines = [
        {
            "line_id": base_id + line_no,
            "file_name": f"{delivery_id}.csv",
            "line_no": line_no,
            "line_text": text,
        }
        for line_no, text in enumerate(raw_lines, start=1)
    ]
    return {"customer_feed": feed, "customer_lines": lines}


# job -> table -> (column, values after the first delivery, values added by the second delivery)
WRITES = {
    appends.append_with_quarantine: {
        "customer": ("feed_id", [11], [21]),
        "customer_quarantine": ("feed_id", [12, 13], [22, 23]),
    },
    appends.append_customer_batches: {
        "customer": ("cust_id", [11], [21]),
        "batch_outcomes": (
            "batch_id || outcome",
            ["10accepted", "11invalid_rows"],
            ["20accepted", "21invalid_rows"],
        ),
    },
    appends.ingest_customer_files: {
        "staged_customers": ("cust_id", [10], [20]),
        "rejected_lines": ("raw_line", ["10,Ada"], ["20,Ada"]),
    },
    merges.upsert_customers: {
        "customer": ("cust_id", [11], [21]),
        "refused_changes": ("feed_id", [12, 13], [22, 23]),
    },
    quality.repair_quarantined_rows: {
        "recovered_rows": ("feed_id", [12], [22]),
        "unrecovered_rows": ("feed_id", [13], [23]),
    },
}


@pytest.mark.parametrize("job", WRITES)
def test_retry_after_failure_between_tables_writes_rows_exactly_once(
    spark, tmp_path, target, job
):
    sources = write_sources(tmp_path / "first", **make_delivery(1))
    with stopping_between_tables():
        job(spark, sources, target)
    assert not job(spark, sources, target).isEmpty()
    for table, (column, first_values, _) in WRITES[job].items():
        assert read_target_rows(spark, target, table, column) == [
            (value,) for value in first_values
        ]


@pytest.mark.parametrize("job", WRITES)
def test_second_delivery_is_appended_to_first(spark, tmp_path, target, job):
    for delivery_id in (1, 2):
        job(
            spark,
            write_sources(tmp_path / str(delivery_id), **make_delivery(delivery_id)),
            target,
        )
    for table, (column, first_values, second_values) in WRITES[job].items():
        assert read_target_rows(spark, target, table, column) == [
            (value,) for value in first_values + second_values
        ]


def test_redelivered_messages_are_deduplicated(spark, tmp_path, target):
    first_feed, second_feed = (
        make_delivery(delivery_id)["customer_feed"] for delivery_id in (1, 2)
    )
    appends.append_with_quarantine(
        spark, write_sources(tmp_path / "1", customer_feed=first_feed), target
    )
    appends.append_with_quarantine(
        spark,
        write_sources(tmp_path / "2", customer_feed=first_feed + second_feed),
        target,
    )
    assert read_target_rows(spark, target, "customer_quarantine", "feed_id") == [
        (12,),
        (13,),
        (22,),
        (23,),
    ]
