"""A consumer that joins the customer stream with the demographics stream."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dimkeep.functions.dates import MICROS_PER_DAY, micros_between, periods_since_epoch
from dimkeep.operators.skew import salted_join
from dimkeep.plans.spec import TableSpec
from dimkeep.sources.inputs import CUSTOMER_FEED, DEMOGRAPHICS_FEED
from dimkeep.sources.warehouse import Warehouse
from dimkeep.streaming.consumer import Consumer, MicroBatch

MERGED_COLUMNS = ("cust_gender", "cust_marital_status", "cust_income_level")

_VALUE_TYPES = {"cust_id": "bigint", **dict.fromkeys(MERGED_COLUMNS, "string")}
_MESSAGE_TYPES = {"changed_at": "timestamp", "received_at": "timestamp", **_VALUE_TYPES}

CUSTOMER_MESSAGES = TableSpec.of_types(
    "customer_messages", feed_id="bigint", **_MESSAGE_TYPES
)
DEMOGRAPHIC_MESSAGES = TableSpec.of_types(
    "demographic_messages", update_id="bigint", **_MESSAGE_TYPES
)
MATCHED_ROWS = TableSpec.of_types(
    "matched_rows", feed_id="bigint", update_id="bigint", **_VALUE_TYPES
)
# Rows that had no match in the micro-batch they arrived in. A later update may still match them.
UNMATCHED_ROWS = MATCHED_ROWS.renamed("unmatched_on_arrival")


class DemographicsJoin(Consumer):
    """Joins each customer row to that customer's updates made up to ``window_micros`` after it.

    Both sides are persisted, so late data on either side is always matched. Each micro-batch joins
    only its new rows, against the rows of the other side that fall within the join window.
    """

    name = "join_demographics"
    feeds = (
        CUSTOMER_FEED.only(*CUSTOMER_MESSAGES.column_names),
        DEMOGRAPHICS_FEED.only(*DEMOGRAPHIC_MESSAGES.column_names),
    )

    def __init__(
        self, warehouse: Warehouse, window_micros: int = MICROS_PER_DAY
    ) -> None:
        super().__init__(warehouse)
        self.reach = window_micros
        self.rows = warehouse.ensure(CUSTOMER_MESSAGES)
        self.updates = warehouse.ensure(DEMOGRAPHIC_MESSAGES)
        self.matched = warehouse.ensure(MATCHED_ROWS)
        self.unmatched = warehouse.ensure(UNMATCHED_ROWS)

    def handle(self, batch: MicroBatch) -> None:
        new_messages_df = batch.unseen("feed_id", [self.rows]).unionByName(
            batch.unseen("update_id", [self.updates])
        )
        routes = {self.rows: "feed_id IS NOT NULL", self.updates: "true"}
        self.warehouse.route(new_messages_df, routes, batch.label, batch.spans)
        self.matched.append(self._new_pairs(batch), batch.label)
        new_customers_df = self.rows.read_load(batch.label)
        new_matches_df = self.matched.read_load(batch.label)
        self.unmatched.append(
            _filter_unmatched(new_customers_df, new_matches_df), batch.label
        )

    def result(self) -> DataFrame:
        """Return all matches so far plus the still-unmatched rows. Complete even while the stream is running."""
        matched_df = self.matched.read()
        return matched_df.unionByName(
            _filter_unmatched(self.unmatched.read(), matched_df)
        )

    def _new_pairs(self, batch: MicroBatch) -> DataFrame:
        """Match new customer rows to all updates, and existing rows to new updates, in a single join."""
        label = batch.label
        lookback = batch.around("changed_at", before=self.reach)
        lookahead = batch.around("changed_at", after=self.reach)
        customers_df = _union_with_pairing_tag(
            self.rows.read_load(label), self.rows.read(without=label, within=lookback)
        )
        updates_df = _union_with_pairing_tag(
            self.updates.read(within=lookahead), self.updates.read_load(label)
        )

        # Bucket timestamps by the join window length to turn the range join into an equi-join:
        # an update can only match rows in its own bucket or the previous one.
        bucket_expr = periods_since_epoch("changed_at", self.reach)
        customers_df = customers_df.drop("received_at").selectExpr(
            "*", f"{bucket_expr} AS period"
        )
        updates_df = updates_df.selectExpr(
            "pairing",
            "cust_id",
            f"explode(array({bucket_expr}, {bucket_expr} - 1)) AS period",
            "update_id",
            "changed_at AS updated_at",
            *(f"{name} AS new_{name}" for name in MERGED_COLUMNS),
        )
        return (
            salted_join(
                customers_df, updates_df, ["pairing", "cust_id", "period"], "inner"
            )
            .filter(
                f"{micros_between('changed_at', 'updated_at')} BETWEEN 0 AND {self.reach}"
            )
            .selectExpr(
                "feed_id",
                "update_id",
                "cust_id",
                *(f"coalesce(new_{name}, {name}) AS {name}" for name in MERGED_COLUMNS),
            )
        )


def _filter_unmatched(df: DataFrame, matched_df: DataFrame) -> DataFrame:
    return df.join(matched_df.select("feed_id").distinct(), "feed_id", "left_anti")


def _union_with_pairing_tag(first_df: DataFrame, second_df: DataFrame) -> DataFrame:
    return first_df.selectExpr("*", "1 AS pairing").union(
        second_df.selectExpr("*", "2")
    )
