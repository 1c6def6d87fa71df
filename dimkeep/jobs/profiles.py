"""Exact profiles of the source data, for choosing types, widths, keys and constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimkeep.functions.dates import utc_week
from dimkeep.functions.logic import any_of
from dimkeep.functions.text import literal
from dimkeep.jobs.run import JobRun
from dimkeep.operators.fitting import fit
from dimkeep.operators.grouping import aggregate, value_counts
from dimkeep.operators.ordering import with_row_number
from dimkeep.operators.profiling import (
    profile_candidate_keys,
    compute_category_drift,
    profile_columns,
    find_normalization_collisions,
    profile_functional_dependencies,
)
from dimkeep.plans.dimensions import (
    COUNTRY_COLUMNS,
    CUSTOMER_COLUMNS,
    INITIAL_CUSTOMER,
    VALUE_LIST_RULES,
)
from dimkeep.sources.inputs import (
    CHANNEL_SOURCE,
    CUSTOMER_FEED,
    CUSTOMERS_CORE,
    CUSTOMERS_EXT,
    STORED_CUSTOMERS,
)

CODED_COLUMNS = tuple(rule.column for rule in VALUE_LIST_RULES)
GEOGRAPHY_COLUMNS = (
    "cust_postal_code",
    "cust_city",
    "cust_state_province",
    *COUNTRY_COLUMNS,
)
IDENTIFYING_COLUMNS = (
    "cust_id",
    "cust_first_name",
    "cust_last_name",
    "cust_main_phone_number",
    "cust_email",
    "cust_postal_code",
)


def profile_channel_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the distinct channel classes, numbered in code point order with nulls first."""
    classes = value_counts(
        JobRun(spark, source_dir).read(CHANNEL_SOURCE), ["channel_class"]
    )
    numbered = with_row_number(classes, order_by=["value"], within=["column_name"])
    return numbered.selectExpr("value AS channel_class", "position").orderBy("position")


def profile_customer_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the extension table's categorical values, their frequencies and whether the initial rules allow them."""
    run = JobRun(spark, source_dir)
    customers_ext = run.read(CUSTOMERS_EXT)
    counts = with_row_number(
        value_counts(customers_ext, CODED_COLUMNS), ["value"], within=["column_name"]
    )
    pivot_exprs = (
        f"IF(column_name = {literal(name)}, value, NULL) AS {name}"
        for name in CODED_COLUMNS
    )
    return fit(counts.selectExpr("*", *pivot_exprs), INITIAL_CUSTOMER).selectExpr(
        "column_name",
        "value",
        "position",
        "n_rows",
        f"try_divide(n_rows, {customers_ext.count()}) AS share",
        f"NOT {any_of(rule.fails(run.as_of) for rule in VALUE_LIST_RULES)} AS allowed",
    )


def profile_customer_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile null counts, distinct counts, lengths and ranges for each customer column in the feed."""
    feed = JobRun(spark, source_dir).read(CUSTOMER_FEED)
    return profile_columns(feed, CUSTOMER_COLUMNS, extreme_type="decimal(21,2)").select(
        "column_name",
        "n_null",
        "n_distinct",
        "n_blank",
        "max_length",
        "min_value",
        "max_value",
    )


def collation_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find feed values that would collide under a collation that ignores case and trailing spaces."""
    columns = [*CODED_COLUMNS, "cust_city", "cust_state_province", "country_name"]
    return find_normalization_collisions(
        JobRun(spark, source_dir).messages(columns), columns
    )


def country_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """List conflicting variants of the same country id in the feed, which would violate the primary key."""
    messages = JobRun(spark, source_dir).messages([*COUNTRY_COLUMNS, "received_at"])
    variants = aggregate(
        messages.filter("country_id IS NOT NULL"),
        COUNTRY_COLUMNS,
        n_rows="count(*)",
        first_received_at="min(received_at)",
    )
    conflicts = aggregate(variants, ["country_id"], n_variants="count(*)").filter(
        "n_variants > 1"
    )
    return variants.join(conflicts, "country_id").select(
        *COUNTRY_COLUMNS, "n_rows", "n_variants", "first_received_at"
    )


def domain_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure drift in the feed's categorical columns against the stored customers, per UTC week."""
    run = JobRun(spark, source_dir)
    messages = run.messages([*CODED_COLUMNS, f"{utc_week('changed_at')} AS week_start"])
    return compute_category_drift(
        messages, run.read(STORED_CUSTOMERS), CODED_COLUMNS, period="week_start"
    )


def discover_dependencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check functional dependencies among the extract's geography columns to guide schema normalization."""
    return profile_functional_dependencies(
        JobRun(spark, source_dir).read(CUSTOMERS_CORE), GEOGRAPHY_COLUMNS
    )


def discover_candidate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check which of the extract's identifying columns, alone or in pairs, are candidate keys."""
    return profile_candidate_keys(
        JobRun(spark, source_dir).read(CUSTOMERS_CORE), IDENTIFYING_COLUMNS
    )
