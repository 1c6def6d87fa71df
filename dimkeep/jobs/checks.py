"""Data quality checks that each list violations of one rule type. An empty result means the check passed.

Unless stated otherwise, a redelivered message is reported once. Deduplication runs after the
filter, so only violations are shuffled.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dimkeep.functions.dates import today
from dimkeep.functions.logic import any_of
from dimkeep.jobs.run import JobRun
from dimkeep.operators.fitting import cast_columns
from dimkeep.operators.grouping import aggregate
from dimkeep.operators.keys import find_key_conflicts, find_orphans
from dimkeep.operators.loading import build_validator
from dimkeep.operators.violations import (
    find_failed_checks,
    find_missing_values,
    find_overlong_values,
)
from dimkeep.plans.dimensions import (
    BIRTH_YEAR_RULE,
    CHANNEL_CLASS_RULE,
    COUNTRY,
    COUNTRY_RULE,
    CREDIT_LIMIT_RULE,
    EARLIEST_BIRTH_YEAR,
    EMAIL_RULE,
    GENDER_RULE,
    INCOME_RULE,
    INITIAL_CUSTOMER,
    MARITAL_RULE,
    VALUE_LIST_RULES,
)
from dimkeep.plans.spec import Check
from dimkeep.sources.inputs import (
    CHANNEL_SOURCE,
    CUSTOMER_FEED,
    DEMOGRAPHICS_FEED,
    STORED_COUNTRIES,
    STORED_CUSTOMERS,
)
from dimkeep.sources.small import create_small_dataframe


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """List null feed values in columns required by the customer or country table."""
    required_columns = sorted(
        {*INITIAL_CUSTOMER.required_columns, *COUNTRY.required_columns}
    )
    feed = JobRun(spark, source_dir).read(CUSTOMER_FEED)
    missing = find_missing_values(
        feed, required_columns, keep=["feed_id", "batch_id", "cust_id"]
    )
    return missing.select("feed_id", "column_name", "batch_id", "cust_id").distinct()


def check_length(spark: SparkSession, source_dir: str) -> DataFrame:
    """List feed values that exceed their column width in the initial schema."""
    feed = JobRun(spark, source_dir).read(CUSTOMER_FEED)
    return find_overlong_values(
        feed, INITIAL_CUSTOMER.widths | COUNTRY.widths, ["feed_id"]
    ).distinct()


def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """List IDs that would be duplicated if all feed rows, including redeliveries, were appended."""
    run = JobRun(spark, source_dir)
    return find_key_conflicts(
        run.read(CUSTOMER_FEED), ["cust_id"], run.read(STORED_CUSTOMERS)
    )


def check_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """List customers in the feed whose country ID is missing from the country dimension."""
    run = JobRun(spark, source_dir)
    orphans = find_orphans(
        run.read(CUSTOMER_FEED), run.read(STORED_COUNTRIES), COUNTRY_RULE
    )
    return orphans.select("feed_id", "cust_id", "country_id", "country_name").distinct()


def check_domain_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """List genders, marital statuses and income levels in the feed that the initial rules do not allow."""
    return _find_check_failures(JobRun(spark, source_dir), *VALUE_LIST_RULES)


def check_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """List genders in the feed other than M, F and U."""
    return _find_check_failures(JobRun(spark, source_dir), GENDER_RULE)


def check_marital_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """List marital statuses in the feed that the initial rule does not allow."""
    return _find_check_failures(JobRun(spark, source_dir), MARITAL_RULE)


def check_income_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """List income levels in the feed that are not a single letter from A to H."""
    return _find_check_failures(JobRun(spark, source_dir), INCOME_RULE)


def check_credit_limit(spark: SparkSession, source_dir: str) -> DataFrame:
    """List negative credit limits in the feed."""
    return _find_check_failures(JobRun(spark, source_dir), CREDIT_LIMIT_RULE)


def check_birth_year(
    spark: SparkSession, source_dir: str, as_of: date | None = None
) -> DataFrame:
    """List birth years in the feed that are before 1900 or after the as-of year."""
    return _find_check_failures(JobRun(spark, source_dir, as_of=as_of), BIRTH_YEAR_RULE)


def check_email(spark: SparkSession, source_dir: str) -> DataFrame:
    """List email addresses in the feed that have no @ sign."""
    return _find_check_failures(JobRun(spark, source_dir), EMAIL_RULE)


def check_business_rules(
    spark: SparkSession, source_dir: str, as_of: date | None = None
) -> DataFrame:
    """List messages with an invalid credit limit, birth year or email, with one flag per rule."""
    run = JobRun(spark, source_dir, as_of=as_of)
    rules_by_flag = {
        "bad_credit_limit": CREDIT_LIMIT_RULE,
        "bad_birth_year": BIRTH_YEAR_RULE,
        "bad_email": EMAIL_RULE,
    }
    has_violation = any_of(
        f"NOT ({rule.holds(run.as_of)})" for rule in rules_by_flag.values()
    )
    return (
        run.read(CUSTOMER_FEED)
        .filter(has_violation)
        .selectExpr(
            "feed_id",
            "cust_id",
            *(rule.column for rule in rules_by_flag.values()),
            *(
                f"{rule.fails(run.as_of)} AS {flag}"
                for flag, rule in rules_by_flag.items()
            ),
        )
        .distinct()
    )


def check_birth_year_today(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count messages per out-of-range birth year as of the current UTC date, which is read once."""
    invalid_years = _find_check_failures(
        JobRun(spark, source_dir, as_of=today()), BIRTH_YEAR_RULE
    )
    reason = f"IF(value < {EARLIEST_BIRTH_YEAR}, 'too_early', 'future') AS reason"
    return aggregate(
        invalid_years, ["value AS cust_year_of_birth", reason], n_rows="count(*)"
    )


def check_channel_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """List channels that violate the initial channel class rule, including duplicate rows."""
    run = JobRun(spark, source_dir)
    invalid_channels = run.read(CHANNEL_SOURCE).filter(
        f"NOT ({CHANNEL_CLASS_RULE.holds(run.as_of)})"
    )
    return invalid_channels.select("channel_id", "channel_desc", "channel_class")


def check_stored_dimensions(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Count the stored countries and customers that violate each rule persisted with their table.

    Stored dimensions are copied without validation, so use this job to verify them.
    """
    run = JobRun(spark, source_dir, target_dir, as_of)
    audits = [
        build_validator(table, run.as_of).audit(table.read())
        for table in (run.countries(), run.customers())
    ]
    report = [
        (audit.table, rule, audit.n_rows, n_violations)
        for audit in audits
        for rule, n_violations in sorted(audit.by_rule.items())
    ]
    return create_small_dataframe(
        spark,
        report,
        "table_name string, rule_name string, n_rows bigint, n_breaking bigint",
    )


def conform_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cast demographic updates to 32-bit integers and two-place decimals, reporting the columns that fail.

    The ID is also cast, to show which customers would overflow a 32-bit key.
    """
    target_types = {
        "cust_id": "int",
        "cust_year_of_birth": "int",
        "cust_credit_limit": "decimal(18,2)",
    }
    updates = (
        JobRun(spark, source_dir)
        .read(DEMOGRAPHICS_FEED)
        .select("update_id", *target_types)
    )
    return cast_columns(updates.distinct(), target_types).withColumnRenamed(
        "cust_id", "cust_id_int"
    )


def _find_check_failures(run: JobRun, *checks: Check) -> DataFrame:
    id_columns = ["feed_id", "cust_id"]
    feed = run.read(CUSTOMER_FEED).selectExpr(
        *id_columns, *(check.column for check in checks)
    )
    failures = find_failed_checks(feed, INITIAL_CUSTOMER, checks, run.as_of, id_columns)
    return failures.selectExpr("feed_id", "rule_name", "cust_id", "value").distinct()
