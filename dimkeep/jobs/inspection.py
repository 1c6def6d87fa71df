"""Diagnostic queries for inspecting each step of a load and the rows that match each rule.

Filters keep only rows where the predicate is true. They are not the complement of a check constraint's
violations, because the constraint also accepts rows where the predicate is null.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dimkeep.functions.dates import utc_day
from dimkeep.jobs.candidates import (
    MERGED_GENDER,
    build_channel_candidates,
    build_country_candidates,
    join_customer_sources,
)
from dimkeep.jobs.run import JobRun
from dimkeep.plans.dimensions import (
    BIRTH_YEAR_RULE,
    CREDIT_LIMIT_RULE,
    EMAIL_RULE,
    GENDER_RULE,
)
from dimkeep.plans.spec import Check
from dimkeep.sources.inputs import (
    CHANNEL_SOURCE,
    CUSTOMER_FEED,
    CUSTOMERS_CORE,
    CUSTOMERS_EXT,
)


def core_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the core customer extract as read by the load jobs."""
    return JobRun(spark, source_dir).read(CUSTOMERS_CORE)


def offered_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the extract's distinct candidate rows for the country dimension."""
    return build_country_candidates(core_extract(spark, source_dir))


def offered_channels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the source channels with columns renamed to match the dimension."""
    return build_channel_candidates(JobRun(spark, source_dir).read(CHANNEL_SOURCE))


def joined_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Left join core customers to their extension rows, keeping both gender columns."""
    run = JobRun(spark, source_dir)
    return join_customer_sources(run.read(CUSTOMERS_CORE), run.read(CUSTOMERS_EXT))


def merged_genders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's gender from both sources, along with the merged value."""
    run = JobRun(spark, source_dir)
    core = run.read(CUSTOMERS_CORE).select("cust_id", "cust_gender")
    extension = run.read(CUSTOMERS_EXT).select("cust_id", "cust_gender")
    return join_customer_sources(core, extension).selectExpr(
        "*", f"{MERGED_GENDER} AS cust_gender"
    )


def channel_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the distinct channel classes, sorted with nulls first."""
    classes = JobRun(spark, source_dir).read(CHANNEL_SOURCE).select("channel_class")
    return classes.distinct().orderBy("channel_class")


def channels_by_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all channels sorted by class and id. Including the id lets a large class span multiple partitions."""
    return (
        JobRun(spark, source_dir)
        .read(CHANNEL_SOURCE)
        .orderBy("channel_class", "channel_id")
    )


def rows_with_listed_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return feed rows whose gender is exactly M, F or U."""
    return _filter_feed_by_rule(JobRun(spark, source_dir), GENDER_RULE)


def rows_without_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return feed rows whose gender is null."""
    return _filter_feed(JobRun(spark, source_dir), "cust_gender", "cust_gender IS NULL")


def rows_with_allowed_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return feed rows whose gender is M, F, U or null."""
    run = JobRun(spark, source_dir)
    return _filter_feed(
        run, "cust_gender", f"{GENDER_RULE.holds(run.as_of)} OR cust_gender IS NULL"
    )


def rows_with_credit_limit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return feed rows with a non-negative credit limit."""
    return _filter_feed_by_rule(JobRun(spark, source_dir), CREDIT_LIMIT_RULE)


def rows_with_possible_birth_year(
    spark: SparkSession, source_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return feed rows with a birth year from 1900 to the as-of year."""
    return _filter_feed_by_rule(JobRun(spark, source_dir, as_of=as_of), BIRTH_YEAR_RULE)


def rows_with_email(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return feed rows whose email contains ``@``."""
    return _filter_feed_by_rule(JobRun(spark, source_dir), EMAIL_RULE)


def rows_born_in_future(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return feed rows with a birth year after the current UTC year at query execution time."""
    is_future_birth_year = (
        f"cust_year_of_birth > year({utc_day('current_timestamp()')})"
    )
    return _filter_feed(
        JobRun(spark, source_dir), "cust_year_of_birth", is_future_birth_year
    )


def ages_at_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the UTC year of each change in the feed and the age the customer reached that year."""
    year_expr = f"year({utc_day('changed_at')})"
    age_expr = f"{year_expr} - CAST(cust_year_of_birth AS bigint)"
    feed = JobRun(spark, source_dir).read(CUSTOMER_FEED)
    return feed.selectExpr(
        "feed_id", "cust_id", f"{year_expr} AS change_year", f"{age_expr} AS age"
    )


def _filter_feed_by_rule(run: JobRun, rule: Check) -> DataFrame:
    return _filter_feed(run, rule.column, rule.holds(run.as_of))


def _filter_feed(run: JobRun, column: str, predicate: str) -> DataFrame:
    return (
        run.read(CUSTOMER_FEED)
        .filter(predicate)
        .selectExpr("feed_id", "cust_id", column)
    )
