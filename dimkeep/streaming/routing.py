"""Streaming consumers that validate incoming customer rows and route them to target tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from dimkeep.operators.fitting import truncate_accepted_rows
from dimkeep.operators.grouping import aggregate
from dimkeep.operators.loading import build_validator
from dimkeep.operators.skew import is_auto_broadcast, lookup_join
from dimkeep.operators.validation import Validator
from dimkeep.sources.inputs import CUSTOMER_FEED
from dimkeep.sources.scratch import materialize
from dimkeep.sources.warehouse import Load, Table, Warehouse
from dimkeep.streaming.consumer import Consumer, MicroBatch

CLEAN_FEED = CUSTOMER_FEED.renamed("clean_feed")
QUARANTINED_FEED = CUSTOMER_FEED.renamed("quarantined_feed").add_columns(
    broken="string"
)
REJECTED_INSERTS = CUSTOMER_FEED.renamed("refused_inserts").add_columns(
    broken="string", verdict="string", holder_feed_id="bigint"
)


class RowRouter(Consumer):
    """Writes valid rows, truncated to column widths, to a clean table and quarantines invalid rows unchanged."""

    name = "validate_customers"

    def __init__(self, warehouse: Warehouse, validator: Validator) -> None:
        super().__init__(warehouse)
        self.validator = validator
        self.clean = warehouse.ensure(CLEAN_FEED)
        self.quarantine = warehouse.ensure(QUARANTINED_FEED)

    def handle(self, batch: MicroBatch) -> None:
        validated_df = self.validator.judge(
            batch.unseen("feed_id", [self.clean, self.quarantine])
        )
        self.warehouse.route(
            truncate_accepted_rows(validated_df, self.validator.spec, "broken = ''"),
            {self.clean: "broken = ''", self.quarantine: "true"},
            batch.label,
            batch.spans,
        )

    def result(self) -> DataFrame:
        clean_df = self.clean.read().selectExpr(
            "feed_id", "cust_id", "'' AS broken", "'clean' AS destination"
        )
        quarantined_df = self.quarantine.read().selectExpr(
            "feed_id", "cust_id", "broken", "'quarantine'"
        )
        return clean_df.union(quarantined_df)


class UniqueKeyInserter(Consumer):
    """Inserts valid rows whose key is not yet in the customer table and rejects the rest.

    Duplicate keys within a micro-batch resolve to the earliest row by ``received_at``, then ``feed_id``.
    The table needs both columns to identify the row that owns a key and to detect redeliveries.
    """

    name = "key_guard"

    def __init__(self, customers: Table, as_of: date | None = None) -> None:
        super().__init__(customers.warehouse)
        self.validator = build_validator(customers, as_of)
        self.customers = customers
        self.refused = self.warehouse.ensure(REJECTED_INSERTS)

    def handle(self, batch: MicroBatch) -> None:
        # Compute the verdicts first, because that scan also collects the batch's min/max ranges (spans).
        verdicts_df = self._verdicts(batch)
        classified_df = batch.unseen(
            "feed_id", [self._delivered_customers(), self.refused]
        ).join(verdicts_df, "feed_id")
        self.warehouse.route(
            truncate_accepted_rows(
                classified_df, self.customers.spec, "verdict = 'inserted'"
            ),
            {self.customers: "verdict = 'inserted'", self.refused: "true"},
            batch.label,
            batch.spans,
        )
        self.customers.compact_series(self.name, cluster_by="received_at")

    def result(self) -> DataFrame:
        rejected_df = self.refused.read().select(
            "feed_id", "cust_id", "verdict", "holder_feed_id"
        )
        inserted_df = self._delivered_customers().read().filter("feed_id IS NOT NULL")
        return rejected_df.union(
            inserted_df.selectExpr("feed_id", "cust_id", "'inserted'", "NULL")
        )

    def _verdicts(self, batch: MicroBatch) -> DataFrame:
        """Compute each message's insert outcome using only key columns, so full rows are shuffled only once."""
        with batch.measuring_spans() as batch_df:
            candidates_df = self.validator.judge(batch_df).select(
                "feed_id", "cust_id", "received_at", "broken"
            )
            candidates_df = materialize(candidates_df.distinct(), "offers")
        earliest_df = aggregate(
            candidates_df.filter("broken = ''"),
            ["cust_id"],
            first="min(struct(received_at, feed_id)).feed_id",
        )
        existing_df = self.customers.read(without=batch.label)
        # For a small batch, prefilter the table's keys with a broadcast semi join to avoid shuffling them.
        # For a large batch, the semi join would also shuffle and only duplicate the work of the next join.
        if is_auto_broadcast(earliest_df.select("cust_id")):
            existing_df = existing_df.join(earliest_df, "cust_id", "left_semi")
        existing_df = existing_df.selectExpr(
            "cust_id", "feed_id AS source", "true AS is_stored"
        )
        key_owners_df = earliest_df.join(existing_df, "cust_id", "left").selectExpr(
            "cust_id", "IF(is_stored, source, first) AS holder"
        )
        verdict_expr = """CASE WHEN broken != '' THEN 'invalid'
                          WHEN holder IS NULL THEN 'stored_key'
                          WHEN holder = feed_id THEN 'inserted'
                          ELSE 'repeated_key' END"""
        return (
            lookup_join(candidates_df, key_owners_df, ["cust_id"])
            .selectExpr("feed_id", "broken", "holder", f"{verdict_expr} AS verdict")
            .selectExpr(
                "*", "IF(verdict = 'repeated_key', holder, NULL) AS holder_feed_id"
            )
        )

    def _delivered_customers(self) -> Table:
        """Return the customer table restricted to loads that may contain feed messages."""
        return self._customers_in(
            lambda load: load.path not in self._paths_without_messages
        )

    @cached_property
    def _paths_without_messages(self) -> set[str | None]:
        """Paths of the loads without spans, provided none of them contains feed messages.

        These loads, such as the initial snapshot, cannot be pruned by time, so they are scanned once.
        """
        undated_table = self._customers_in(lambda load: not load.spans)
        has_no_messages = undated_table.read().filter("feed_id IS NOT NULL").isEmpty()
        return {load.path for load in undated_table.loads} if has_no_messages else set()

    def _customers_in(self, predicate: Callable[[Load], bool]) -> Table:
        """Return the customer table restricted to loads matching ``predicate``. Use it only for reads."""
        table = self.customers
        return Table(
            table.warehouse,
            table.spec,
            list(filter(predicate, table.loads)),
            table.version,
        )
