"""Data quality reports and safe automatic repairs for the customer feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dimkeep.functions.dates import utc_day
from dimkeep.functions.logic import explode_records
from dimkeep.functions.text import ascii_lower_case, literal
from dimkeep.jobs.run import JobRun
from dimkeep.operators.grouping import aggregate, with_sql_columns
from dimkeep.operators.keys import exclude_written_messages
from dimkeep.plans.dimensions import CUSTOMER, CUSTOMER_COLUMNS, CUSTOMER_STRING_COLUMNS
from dimkeep.plans.spec import TableSpec
from dimkeep.sources.inputs import CUSTOMER_FEED, STORED_CUSTOMERS
from dimkeep.sources.scratch import materialize
from dimkeep.sources.small import create_small_dataframe

EXAMPLES_PER_RULE = 5
TREND_DAYS = 7
ALERT_FACTOR = 2
SAMPLE_FRACTION = 0.1

# Maps unambiguous lowercase gender spellings to their codes.
GENDER_SPELLINGS = {"m": "M", "male": "M", "f": "F", "female": "F", "u": "U"}

RECOVERED_ROWS = TableSpec.of_types(
    "recovered_rows",
    feed_id="bigint",
    **CUSTOMER.types,
    broken_before="string",
    broken_after="string",
)
UNRECOVERED_ROWS = RECOVERED_ROWS.renamed("unrecovered_rows")


def violation_report(
    spark: SparkSession, source_dir: str, as_of: date | None = None
) -> DataFrame:
    """Count violating rows per rule, treating the whole feed, including duplicates, as one insert."""
    run = JobRun(spark, source_dir, as_of=as_of)
    audit = run.validator().audit(
        run.read(CUSTOMER_FEED), stored=run.read(STORED_CUSTOMERS)
    )
    return create_small_dataframe(
        spark, sorted(audit.by_rule.items()), "rule_name string, n_rows bigint"
    )


def violation_patterns(
    spark: SparkSession, source_dir: str, as_of: date | None = None
) -> DataFrame:
    """Group messages by the exact set of row rules they violate, to show which violations co-occur."""
    run = JobRun(spark, source_dir, as_of=as_of)
    validated = run.validator().judge(run.read(CUSTOMER_FEED))
    patterns = aggregate(
        validated.select("feed_id", "batch_id", "cust_id", "broken").distinct(),
        ["broken"],
        n_rows="count(*)",
        n_batches="count(DISTINCT batch_id)",
        n_customers="count(DISTINCT cust_id)",
    )
    # collect_list is bounded: there is at most one pattern per set of rules, regardless of feed size.
    with_total = patterns.selectExpr(
        "inline(collect_list(struct(*)))", "sum(n_rows) AS n_total"
    )
    return with_total.selectExpr(*patterns.columns, "n_rows / n_total AS share")


def violation_examples(
    spark: SparkSession, source_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return the five most recently received violations of each row rule, with the rule's total count."""
    run = JobRun(spark, source_dir, as_of=as_of)
    output_columns = ["feed_id", "batch_id", "cust_id", "received_at"]
    violations = (
        run.validator().breaches(run.read(CUSTOMER_FEED), output_columns).distinct()
    )
    violations = materialize(violations, "breaches")
    # Spark applies the row_number limit before the shuffle, so no task receives all rows for a rule.
    row_number_expr = "row_number() OVER (PARTITION BY rule_name ORDER BY received_at DESC, feed_id DESC)"
    examples = violations.selectExpr(
        "rule_name", f"{row_number_expr} AS position", *output_columns
    )
    totals = aggregate(violations, ["rule_name"], n_breaking="count(*)")
    return examples.filter(f"position <= {EXAMPLES_PER_RULE}").join(totals, "rule_name")


def daily_quality_trend(
    spark: SparkSession, source_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compute each row rule's violation rate per UTC day of arrival.

    ``alert`` flags a rate more than twice ``prior_rate``, the rate over the previous seven days.
    """
    run = JobRun(spark, source_dir, as_of=as_of)
    validator = run.validator()
    flagged = validator.flag(run.read(CUSTOMER_FEED))
    messages = flagged.selectExpr(
        "feed_id", f"{utc_day('received_at')} AS received_day", "breaks.*"
    )
    count_exprs = {rule: f"count_if({rule})" for rule in validator.row_rules}
    daily_counts = aggregate(
        messages.distinct(), ["received_day"], n_rows="count(*)", **count_exprs
    )
    rule_records = (
        {"rule_name": literal(rule), "n_breaking": rule} for rule in count_exprs
    )
    prior_window = f"""OVER (PARTITION BY rule_name ORDER BY unix_date(received_day)
                       RANGE BETWEEN {TREND_DAYS} PRECEDING AND 1 PRECEDING)"""
    # Cross-multiply as decimals so that a rate of exactly twice the prior rate does not trigger an alert.
    alert_condition = f"""CAST(n_breaking AS decimal(18,0)) * prior_rows
                  > CAST(prior_breaking * {ALERT_FACTOR} AS decimal(18,0)) * n_rows"""
    return (
        daily_counts.selectExpr("received_day", "n_rows", explode_records(rule_records))
        .selectExpr(
            "*",
            f"sum(n_rows) {prior_window} AS prior_rows",
            f"sum(n_breaking) {prior_window} AS prior_breaking",
        )
        .selectExpr(
            "received_day",
            "rule_name",
            "n_rows",
            "n_breaking",
            "n_breaking / n_rows AS rate",
            "prior_breaking / prior_rows AS prior_rate",
            f"coalesce({alert_condition}, false) AS alert",
        )
    )


def sampled_violation_rates(
    spark: SparkSession, source_dir: str, as_of: date | None = None
) -> DataFrame:
    """Estimate each row rule's violation rate from a 10% random sample, including duplicates."""
    run = JobRun(spark, source_dir, as_of=as_of)
    feed = run.read(CUSTOMER_FEED)
    validator = run.validator()
    n_total = feed.count()
    rates = (
        {
            "rule_name": literal(rule),
            "n_total": f"{n_total}L",
            "n_sampled": "count(*)",
            "estimated_rate": f"try_divide(count_if(breaks.{rule}), count(*))",
        }
        for rule in validator.row_rules
    )
    return validator.flag(feed.sample(SAMPLE_FRACTION, seed=1)).selectExpr(
        explode_records(rates)
    )


def repair_quarantined_rows(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Repair messages that violate a row rule, revalidate them and route them by outcome.

    Repair trims spaces, maps spelled-out genders to their codes and nulls out optional values that
    still fail their check. It never truncates strings or imputes required values. Returns the rows this
    delivery adds to ``recovered_rows`` and ``unrecovered_rows``, with their violations before and after
    repair. Writes are idempotent: each message is added once across redeliveries and reruns.
    """
    run = JobRun(spark, source_dir, target_dir, as_of)
    validator = run.validator()
    feed = run.read(CUSTOMER_FEED)
    recovered, unrecovered = map(
        run.warehouse.ensure, (RECOVERED_ROWS, UNRECOVERED_ROWS)
    )
    invalid = validator.judge(feed).filter("broken != ''")
    rejected = invalid.selectExpr(
        "feed_id", *CUSTOMER_COLUMNS, "broken AS broken_before"
    ).distinct()
    rejected = exclude_written_messages(
        rejected, "feed_id", recovered.read(), unrecovered.read()
    )
    repaired = validator.judge(_repair_rows(rejected, run.as_of)).withColumnRenamed(
        "broken", "broken_after"
    )

    label = run.delivery_label("repair", load_id, feed.select("feed_id"))
    run.warehouse.route(
        repaired, {recovered: "broken_after = ''", unrecovered: "true"}, label
    )
    written = recovered.read_load(label).union(unrecovered.read_load(label))
    return written.selectExpr("*", "broken_after = '' AS recovered")


def _repair_rows(df: DataFrame, as_of: date) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN '{spelling}' THEN '{code}'"
        for spelling, code in GENDER_SPELLINGS.items()
    )
    gender_expr = (
        f"CASE {ascii_lower_case('cust_gender')} {when_clauses} ELSE cust_gender END"
    )
    null_if_invalid = {
        check.column: f"IF({check.fails(as_of)}, NULL, {check.column})"
        for check in CUSTOMER.checks
    }
    trimmed = with_sql_columns(
        df, {name: f"trim({name})" for name in CUSTOMER_STRING_COLUMNS}
    )
    return with_sql_columns(
        with_sql_columns(trimmed, {"cust_gender": gender_expr}), null_if_invalid
    )
