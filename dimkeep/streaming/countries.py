"""A consumer that populates the country dimension from the country attributes in customer rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dimkeep.functions.logic import struct
from dimkeep.operators.fitting import fit
from dimkeep.operators.grouping import aggregate
from dimkeep.operators.loading import build_validator
from dimkeep.plans.dimensions import COUNTRY, COUNTRY_COLUMNS, COUNTRY_STRING_COLUMNS
from dimkeep.plans.spec import TableSpec
from dimkeep.sources.inputs import CUSTOMER_FEED
from dimkeep.sources.warehouse import Table
from dimkeep.streaming.consumer import Consumer, MicroBatch

COUNTRY_MENTIONS = TableSpec.of_types(
    "country_mentions", feed_id="bigint", received_at="timestamp", **COUNTRY.types
)
# A variant is a distinct spelling of a country. These tables have one row per variant per micro-batch.
ACCEPTED_VARIANTS = TableSpec.of_types(
    "accepted_country_variants",
    **COUNTRY.types,
    n_rows="bigint",
    first_received_at="timestamp",
    first_feed_id="bigint",
    status="string",
)
REJECTED_VARIANTS = ACCEPTED_VARIANTS.renamed("refused_country_variants")


class CountryCollector(Consumer):
    """Inserts each country on its first valid occurrence and never updates it."""

    name = "country_dimension"
    feeds = (CUSTOMER_FEED.only(*COUNTRY_MENTIONS.column_names),)

    def __init__(self, countries: Table) -> None:
        super().__init__(countries.warehouse)
        self.countries = countries
        self.mentions = self.warehouse.ensure(COUNTRY_MENTIONS)
        self.accepted = self.warehouse.ensure(ACCEPTED_VARIANTS)
        self.refused = self.warehouse.ensure(REJECTED_VARIANTS)

    def handle(self, batch: MicroBatch) -> None:
        label = batch.label
        new_messages_df = batch.unseen("feed_id", [self.mentions])
        self.mentions.append(
            fit(new_messages_df, self.countries.spec), label, batch.spans
        )
        self.warehouse.route(
            self._variants(
                self.mentions.read_load(label), self.countries.read(without=label)
            ),
            {self.accepted: "status IN ('stored', 'inserted')", self.refused: "true"},
            label,
        )
        inserts_df = self.accepted.read_load(label).filter("status = 'inserted'")
        if not inserts_df.isEmpty():
            self.countries.append(inserts_df, label)

    def result(self) -> DataFrame:
        return aggregate(
            self.accepted.read().union(self.refused.read()),
            COUNTRY_COLUMNS,
            n_rows="sum(n_rows)",
            first_feed_id="min(struct(first_received_at, first_feed_id)).first_feed_id",
            # Later batches mark an inserted variant as 'stored', so 'inserted' takes precedence.
            status="IF(bool_or(status = 'inserted'), 'inserted', min(status))",
        )

    def _variants(self, mentions_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        variants_df = aggregate(
            mentions_df,
            COUNTRY_COLUMNS,
            n_rows="count(*)",
            first="min(struct(received_at, feed_id))",
        )
        validated_df = build_validator(self.countries).judge(variants_df)
        earliest_valid_df = aggregate(
            validated_df,
            ["country_id"],
            earliest="min(first) FILTER (WHERE broken = '')",
        )
        stored_variants_df = existing_df.selectExpr(
            "country_id", f"{struct(COUNTRY_STRING_COLUMNS)} AS known"
        )
        status = f"""CASE WHEN broken != '' THEN 'invalid'
                          WHEN known = {struct(COUNTRY_STRING_COLUMNS)} THEN 'stored'
                          WHEN known IS NULL AND first = earliest THEN 'inserted'
                          ELSE 'conflict' END"""
        return (
            validated_df.join(earliest_valid_df, "country_id", "left")
            .join(stored_variants_df, "country_id", "left")
            .selectExpr(
                *COUNTRY_COLUMNS,
                "n_rows",
                "first.received_at AS first_received_at",
                "first.feed_id AS first_feed_id",
                f"{status} AS status",
            )
        )
