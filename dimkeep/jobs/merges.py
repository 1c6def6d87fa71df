"""Jobs that merge incremental feeds into the stored dimensions."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from dimkeep.concurrency import run_concurrently
from dimkeep.jobs.run import JobRun
from dimkeep.operators.fitting import fit
from dimkeep.operators.grouping import get_latest_per_key
from dimkeep.operators.history import build_scd2_versions
from dimkeep.operators.keys import exclude_written_messages
from dimkeep.operators.loading import build_validator
from dimkeep.operators.merge import (
    majority_vote,
    apply_partial_updates,
    upsert,
    nullify_invalid_values,
)
from dimkeep.plans.dimensions import (
    COUNTRY_COLUMNS,
    COUNTRY_STRING_COLUMNS,
    CUSTOMER_COLUMNS,
    DEMOGRAPHIC_COLUMNS,
)
from dimkeep.sources.inputs import (
    CUSTOMER_FEED,
    DEMOGRAPHICS_FEED,
    LINEAGE_COLUMNS,
    STORED_CUSTOMERS,
)
from dimkeep.sources.scratch import materialize

REJECTED_CHANGES = CUSTOMER_FEED.renamed("refused_changes").add_columns(broken="string")


def upsert_customers(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Upsert each customer's latest valid feed row into the dimension.

    Rows are ordered by ``changed_at``, then ``feed_id``. Invalid rows are appended once each to the
    table ``refused_changes`` and never supersede an older valid row. Returns the merged table with
    each row's ``action``: inserted, updated or unchanged.
    """
    run = JobRun(spark, source_dir, target_dir, as_of)
    table = run.customers()
    reject_table = run.warehouse.ensure(REJECTED_CHANGES)
    validated = build_validator(table, run.as_of).judge(run.read(CUSTOMER_FEED))
    # Key valid rows by cust_id and invalid rows by feed_id, so one pass deduplicates both.
    keyed = validated.selectExpr(
        "*", "broken = '' AS valid", "IF(broken = '', cust_id, feed_id) AS contest"
    )
    changes = materialize(
        get_latest_per_key(keyed, ["valid", "contest"], ["changed_at", "feed_id"]),
        "changes",
    )
    latest_valid = fit(
        changes.filter("valid").select(*CUSTOMER_COLUMNS, *LINEAGE_COLUMNS), table.spec
    )
    merged = upsert(table.read(), latest_valid, "cust_id", compared=CUSTOMER_COLUMNS)
    rejected = exclude_written_messages(
        changes.filter("NOT valid"), "feed_id", reject_table.read()
    )
    with run.warehouse.all_or_none():
        run_concurrently(
            spark,
            lambda: reject_table.append(rejected),
            lambda: table.replace(merged, notes=["action"]),
        )
    return table.read(notes={"action": "string"}).selectExpr(
        *CUSTOMER_COLUMNS, "action"
    )


def upsert_countries(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Upsert countries from the feed into the dimension, resolving conflicts by majority vote.

    Each message whose country fields are complete and within their column widths counts as one vote.
    Returns the merged table with the winning variant's ``n_votes`` and each row's ``action``.
    """
    run = JobRun(spark, source_dir, target_dir)
    table = run.countries()
    validator = build_validator(table)
    valid_rows = validator.valid_rows(run.messages(COUNTRY_COLUMNS))
    resolved = majority_vote(valid_rows, "country_id", COUNTRY_STRING_COLUMNS)
    merged = upsert(
        table.read(), resolved, "country_id", compared=COUNTRY_STRING_COLUMNS
    )
    merged = materialize(merged.fillna({"n_votes": 0}), "merged-countries")
    changed = merged.filter("action != 'unchanged'")
    unchanged = merged.filter("action = 'unchanged'")
    validator.audit(changed, stored=unchanged).require_accepted()
    table.replace(merged, notes=["n_votes", "action"])
    return table.read(notes={"n_votes": "bigint", "action": "string"})


def merge_demographics(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Apply partial demographic updates to the stored customers, column by column.

    Each column takes the latest value that casts successfully and satisfies the table's constraints,
    so no value is overwritten with null. Returns every customer's demographics and the number of
    changed columns (``n_changed``).
    """
    run = JobRun(spark, source_dir, target_dir, as_of)
    table = run.customers()
    updates = nullify_invalid_values(
        run.read(DEMOGRAPHICS_FEED),
        build_validator(table, run.as_of),
        DEMOGRAPHIC_COLUMNS,
    )
    order_by = ["changed_at", "update_id"]
    patched = apply_partial_updates(
        table.read(), updates, "cust_id", order_by, DEMOGRAPHIC_COLUMNS
    )
    table.replace(patched, notes=["n_changed"])
    saved = table.read(notes={"n_changed": "int"})
    return saved.selectExpr("cust_id", *DEMOGRAPHIC_COLUMNS, "n_changed")


def customer_history(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Build SCD Type 2 history from the valid feed rows, with version numbers and validity periods.

    Rows, including late arrivals, are ordered by ``changed_at``. A row with no changes does not
    start a new version. Returns the table ``customer_history``.
    """
    run = JobRun(spark, source_dir, target_dir, as_of)
    return run.warehouse.save("customer_history", _build_customer_versions(run))


def customers_as_of(
    spark: SparkSession,
    source_dir: str,
    moment: datetime | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Build a point-in-time snapshot of the customer dimension from the stored rows and their history.

    A stored row is the customer's version 0, valid until the first change in the feed. A naive
    ``moment`` is treated as UTC; the default is the start of the month before the as-of date. Returns
    each customer's row in effect at that time, with its ``version``, ``valid_from`` and ``valid_to``.
    """
    run = JobRun(spark, source_dir, as_of=as_of)
    moment = moment or (
        datetime(run.as_of.year, run.as_of.month, 1) - timedelta(days=1)
    ).replace(day=1)
    snapshot_ts = f"TIMESTAMP '{moment.replace(tzinfo=moment.tzinfo or timezone.utc).isoformat()}'"
    # Keep one version per customer: the one in effect, or the first version if it starts after the snapshot.
    unexpired = _build_customer_versions(run).filter(
        f"valid_to IS NULL OR valid_to > {snapshot_ts}"
    )
    versions = materialize(
        unexpired.filter(f"valid_from <= {snapshot_ts} OR version = 1"), "versions"
    )
    stored = run.read(STORED_CUSTOMERS).join(
        versions.selectExpr("cust_id", "valid_from AS valid_to"), "cust_id", "left"
    )
    unchanged = stored.filter(
        f"valid_to IS NULL OR valid_to > {snapshot_ts}"
    ).selectExpr("*", "0L AS version")
    return versions.filter(f"valid_from <= {snapshot_ts}").unionByName(
        unchanged, allowMissingColumns=True
    )


def _build_customer_versions(run: JobRun) -> DataFrame:
    feed = run.read(CUSTOMER_FEED)
    return build_scd2_versions(
        run.validator().valid_rows(feed),
        key="cust_id",
        time="changed_at",
        tiebreak="feed_id",
        values=[name for name in CUSTOMER_COLUMNS if name != "cust_id"],
        skew_of=feed,
    )
