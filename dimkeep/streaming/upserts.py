"""Streaming consumer that upserts the latest valid record for each customer."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from dimkeep.operators.grouping import get_latest_per_key
from dimkeep.operators.loading import build_validator
from dimkeep.operators.skew import fits_broadcast, lookup_join
from dimkeep.plans.dimensions import CUSTOMER_COLUMNS
from dimkeep.sources.inputs import CUSTOMER_FEED, LINEAGE_COLUMNS
from dimkeep.sources.warehouse import Table
from dimkeep.streaming.consumer import Consumer, MicroBatch

# Pending changes are merged into the table when they reach this fraction of its size.
MERGE_THRESHOLD_RATIO = 0.1


class CustomerUpserts(Consumer):
    """Upserts the latest record per customer into the customer table, regardless of arrival order.

    Rewriting a large table for a small micro-batch would cost far more than the batch itself, so
    changes are staged in a separate table until they reach the merge threshold, and :meth:`result`
    merges the two on read. The customer table needs ``changed_at`` and ``feed_id`` to determine
    the latest record; this ordering also makes the upsert idempotent.
    """

    name = "upsert_customers"
    feeds = (CUSTOMER_FEED.only(*CUSTOMER_COLUMNS, *LINEAGE_COLUMNS),)

    def __init__(
        self,
        customers: Table,
        as_of: date | None = None,
        merge_share: float = MERGE_THRESHOLD_RATIO,
    ) -> None:
        super().__init__(customers.warehouse)
        self.validator = build_validator(customers, as_of)
        self.merge_share = merge_share
        self.customers = customers
        staging_spec = customers.spec.drop_constraint(customers.spec.primary_key.name)
        self.pending = self.warehouse.ensure(
            staging_spec.renamed("pending_customer_changes")
        )

    def handle(self, batch: MicroBatch) -> None:
        self.pending.append(self.validator.valid_rows(batch.rows), batch.label)
        if self._worth_merging():
            self.settle()
        else:
            self.pending.compact_series(self.name, cluster_by="cust_id")

    def settle(self) -> None:
        """Merge all pending changes into the customer table."""
        if self.pending.loads:
            self.customers.replace(self.result())
            self.pending.clear()

    def result(self) -> DataFrame:
        existing_df = self.customers.read()
        changes_df = self.pending.read()
        if not self.pending.loads:
            return existing_df
        keys_df = changes_df.select("cust_id")
        if self._worth_merging() or not fits_broadcast(keys_df):
            return _merge_latest_records(existing_df, changes_df)
        # Most customers are unchanged, so split them off to avoid shuffling them.
        matched_df, unchanged_df = (
            lookup_join(existing_df, keys_df, ["cust_id"], how)
            for how in ("left_semi", "left_anti")
        )
        return unchanged_df.unionByName(_merge_latest_records(matched_df, changes_df))

    def _worth_merging(self) -> bool:
        return self.pending.size() >= self.merge_share * self.customers.size()


def _merge_latest_records(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    return get_latest_per_key(
        existing_df.unionByName(changes_df), ["cust_id"], ["changed_at", "feed_id"]
    )
