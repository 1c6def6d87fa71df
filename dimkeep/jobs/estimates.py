"""Low-cost approximate profiling of large sources, with documented error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimkeep.jobs.run import JobRun
from dimkeep.operators.grouping import aggregate
from dimkeep.operators.key_filter import build_key_filter, probe_key_filter
from dimkeep.operators.sketches import (
    estimate_distinct_counts,
    find_frequent_values,
    compute_quantiles,
)
from dimkeep.sources.inputs import CUSTOMER_FEED, CUSTOMERS_EXT, STORED_CUSTOMERS

CONTACT_COLUMNS = ("cust_email", "cust_main_phone_number", "cust_postal_code")
PERCENTILES = (5, 25, 50, 75, 95, 99)
FREQUENT_VALUE_SUPPORT = 0.0015


def approx_distinct_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct counts of ids, emails, phones and postal codes per country and overall, within 5%."""
    feed = JobRun(spark, source_dir).read(CUSTOMER_FEED)
    estimates = estimate_distinct_counts(
        feed, "country_id", ["cust_id", *CONTACT_COLUMNS]
    )
    return estimates.selectExpr(
        "IF(is_total, 'all', 'country') AS scope", "* EXCEPT (is_total)"
    )


def approx_credit_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate credit limit quantiles per income level, with a rank error of at most 0.5 percentage points."""
    extension = JobRun(spark, source_dir).read(CUSTOMERS_EXT)
    estimates = compute_quantiles(
        extension, "cust_income_level", "cust_credit_limit", PERCENTILES
    )
    return estimates.selectExpr(
        "cust_income_level", "percent", "n_rows", "quantile AS credit_limit"
    )


def approx_frequent_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find hot keys and placeholder values in the feed.

    Values in at least 0.2% of rows are always reported; values in fewer than 0.1% are never reported.
    """
    feed = JobRun(spark, source_dir).read(CUSTOMER_FEED)
    return find_frequent_values(
        feed, ["cust_id", "country_id", *CONTACT_COLUMNS], FREQUENT_VALUE_SUPPORT
    )


def approx_stored_key_screen(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Check the feed's customer ids against a Bloom filter of the stored ids.

    ``maybe_stored`` can have false positives but no false negatives. The filter is saved to the
    ``customer_key_filter`` table for later loads.
    """
    run = JobRun(spark, source_dir, target_dir)
    key_filter = build_key_filter(run.read(STORED_CUSTOMERS), "cust_id")
    key_filter = run.warehouse.save("customer_key_filter", key_filter)
    feed = run.read(CUSTOMER_FEED).filter("cust_id IS NOT NULL")
    id_counts = aggregate(feed, ["cust_id"], n_rows="count(*)")
    return probe_key_filter(id_counts, "cust_id", key_filter, "maybe_stored")
