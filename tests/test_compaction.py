"""Test that compaction limits the directory count of tables a stream fully scans, without losing or duplicating rows."""

from dimkeep import TableSpec, Warehouse
from dimkeep.jobs import streams
from dimkeep.settings import MAX_UNCOMPACTED_LOADS, TRIGGER_BYTES
from tests.support import settings, tuples


def test_compaction_limits_load_count_and_preserves_other_loads(
    spark, warehouse, target
):
    table = warehouse.create(TableSpec.of_types("events", id="bigint"))
    table.append(spark.range(100, 50_000), "stream-backlog")
    table.append(spark.range(-5, 0), "by-hand")
    initial_loads = table.loads
    with settings(spark, {MAX_UNCOMPACTED_LOADS.key: 4}):
        for batch_id in range(14):
            table.append(
                spark.range(batch_id, batch_id + 1, numPartitions=1),
                f"stream-{batch_id}",
            )
            table.compact_series("stream", "id")
            assert (
                len(table.loads) <= 6 and table.loads[-1].label == f"stream-{batch_id}"
            )
    reopened = Warehouse(spark, target).table("events")
    assert reopened.loads[:2] == initial_loads
    assert tuples(reopened.read().filter("id < 100")) == [(i,) for i in range(-5, 14)]


def test_compaction_does_not_change_key_guard_results(spark, data_dir, target):
    source_dir = data_dir / "sf0.001"
    five_batch_conf = {
        TRIGGER_BYTES.key: (source_dir / "customer_feed.parquet").stat().st_size // 5
        + 1
    }
    with settings(spark, five_batch_conf | {MAX_UNCOMPACTED_LOADS.key: 2}):
        results_with_compaction = tuples(
            streams.stream_key_guard(spark, str(source_dir), target)
        )
    assert len(Warehouse(spark, target).table("customer").loads) <= 4
    assert results_with_compaction == tuples(
        streams.stream_key_guard(spark, str(source_dir))
    )
