"""Jobs that append rows to existing dimensions.

Jobs that write multiple tables are atomic and idempotent. Each delivery is loaded exactly once and is
identified by ``load_id`` if provided, otherwise by its messages.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dimkeep.jobs.candidates import (
    build_country_candidates,
    build_customer_candidates,
    with_numeric_id,
)
from dimkeep.jobs.run import JobRun
from dimkeep.operators.batches import batch_outcomes
from dimkeep.operators.fitting import fit, truncate_accepted_rows
from dimkeep.operators.grouping import deduplicate_by_id
from dimkeep.operators.keys import exclude_written_messages
from dimkeep.operators.loading import try_insert, build_validator
from dimkeep.operators.skew import lookup_join
from dimkeep.operators.verdicts import with_broken_insert_rules
from dimkeep.plans.dimensions import COUNTRY_COLUMNS, CUSTOMER, CUSTOMER_COLUMNS
from dimkeep.plans.spec import TableSpec
from dimkeep.sources.delimited import read_delimited, write_partitioned_text
from dimkeep.sources.inputs import (
    CUSTOMER_FEED,
    CUSTOMER_LINES,
    CUSTOMERS_CORE,
    CUSTOMERS_EXT,
)
from dimkeep.sources.scratch import materialize, new_scratch_path
from dimkeep.sources.warehouse import Table, generate_load_label

CUSTOMER_QUARANTINE = CUSTOMER_FEED.renamed("customer_quarantine").add_columns(
    broken="string"
)
BATCH_OUTCOMES = TableSpec.of_types(
    "batch_outcomes",
    batch_id="bigint",
    n_rows="bigint",
    n_invalid="bigint",
    outcome="string",
)
STAGED_CUSTOMERS = TableSpec.of_types(
    "staged_customers", file_name="string", status="string", **CUSTOMER.types
)
REJECTED_LINES = TableSpec.of_types(
    "rejected_lines", file_name="string", status="string", raw_line="string"
)


def append_new_countries(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Atomically append countries from the extract that are not yet in the table.

    Returns the resulting table, with ``origin`` set to stored or appended.
    """
    run = JobRun(spark, source_dir, target_dir)
    table = run.countries()
    new_countries = _filter_new_rows(
        build_country_candidates(run.offered(CUSTOMERS_CORE)), table, "country_id"
    )
    return _append(table, new_countries, run.as_of).select(*COUNTRY_COLUMNS, "origin")


def append_new_customers(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Atomically append customers from the extract that are not yet in the table.

    Existing customers are neither validated nor updated, so a rerun appends nothing. Returns the
    resulting table, with ``origin`` set to stored or appended.
    """
    run = JobRun(spark, source_dir, target_dir, as_of)
    table = run.customers()
    core = run.offered(CUSTOMERS_CORE)
    new_customers = build_customer_candidates(
        _filter_new_rows(core, table, "cust_id"),
        run.offered(CUSTOMERS_EXT),
        skew_of=core,
    )
    return _append(table, new_customers, run.as_of).selectExpr(
        *CUSTOMER_COLUMNS, "origin"
    )


def append_customer_batches(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Insert the feed's batches in ascending order, accepting or rejecting each one atomically.

    Redelivered rows are not deduplicated. Each batch's row counts and ``outcome`` (invalid_rows,
    repeated_key, stored_key, loaded_key or accepted) are appended to the ``batch_outcomes`` table
    and returned.
    """
    run = JobRun(spark, source_dir, target_dir, as_of)
    table = run.customers()
    feed = run.read(CUSTOMER_FEED)
    outcomes = run.warehouse.ensure(BATCH_OUTCOMES)
    label = run.delivery_label("batches", load_id, feed.select("feed_id", "batch_id"))
    if not outcomes.has_load(label):
        with run.warehouse.all_or_none():
            outcomes.append(
                batch_outcomes(
                    feed, "batch_id", build_validator(table, run.as_of), table.read()
                ),
                label,
            )
            accepted_batches = outcomes.read_load(label).filter("outcome = 'accepted'")
            table.append(
                fit(
                    lookup_join(feed, accepted_batches, ["batch_id"], "left_semi"),
                    table.spec,
                ),
                label,
            )
    return outcomes.read_load(label)


def append_with_quarantine(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Insert valid feed rows and quarantine invalid ones along with the rules they violate.

    Rows that share a customer ID are all quarantined, and messages already in either table are skipped.
    Returns the processed rows with ``broken`` and ``destination``, read back from the
    ``customer`` and ``customer_quarantine`` tables.
    """
    run = JobRun(spark, source_dir, target_dir, as_of)
    table = run.customers(with_lineage=True)
    quarantine = run.warehouse.ensure(CUSTOMER_QUARANTINE)
    feed = run.read(CUSTOMER_FEED)
    label = run.delivery_label("quarantine", load_id, feed.select("feed_id"))
    if not quarantine.has_load(label):
        messages, message_keys = deduplicate_by_id(feed, "feed_id"), deduplicate_by_id(
            feed.select("feed_id", "cust_id"), "feed_id"
        )
        if quarantine.loads:
            messages, message_keys = (
                exclude_written_messages(df, "feed_id", table.read(), quarantine.read())
                for df in (messages, message_keys)
            )
        flagged = build_validator(table, run.as_of).flag(messages)
        validated = with_broken_insert_rules(
            flagged, table.spec, table.read(), materialize(message_keys, "message-keys")
        )
        routes = {table: "broken = ''", quarantine: "true"}
        run.warehouse.route(
            truncate_accepted_rows(validated, table.spec, "broken = ''"), routes, label
        )
    inserted = table.read_load(label).selectExpr(
        "feed_id", "cust_id", "'' AS broken", "'customer' AS destination"
    )
    quarantined = quarantine.read_load(label).selectExpr(
        "feed_id", "cust_id", "broken", "'quarantine'"
    )
    return inserted.union(quarantined)


def ingest_customer_files(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    files_dir: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Ingest reseller CSV files into a typed staging table, routing invalid lines to a reject table.

    Files are read from ``files_dir`` if provided, otherwise restored from their archived lines.
    Writes ``staged_customers`` and ``rejected_lines``. Returns every non-empty, non-header line
    with its ``status``: ok, malformed or bad_number.
    """
    run = JobRun(spark, source_dir, target_dir)
    if files_dir is None:
        restored_dir = new_scratch_path(spark, "customer-files")
        write_partitioned_text(run.read(CUSTOMER_LINES), restored_dir)
        parsed = read_delimited(spark, restored_dir, CUSTOMER, in_parts=True)
    else:
        parsed = read_delimited(spark, files_dir, CUSTOMER)
    staged = run.warehouse.ensure(STAGED_CUSTOMERS)
    rejected = run.warehouse.ensure(REJECTED_LINES)
    label = run.delivery_label("ingest", load_id, parsed)
    run.warehouse.route(parsed, {staged: "status = 'ok'", rejected: "true"}, label)
    return staged.read_load(label).unionByName(
        rejected.read_load(label), allowMissingColumns=True
    )


def _filter_new_rows(df: DataFrame, table: Table, key: str) -> DataFrame:
    existing_keys = table.read().selectExpr(f"{key} AS _id")
    return lookup_join(
        with_numeric_id(df, key), existing_keys, ["_id"], "left_anti"
    ).drop("_id")


def _append(table: Table, df: DataFrame, as_of: date) -> DataFrame:
    label = generate_load_label()
    try_insert(table, df, as_of, label=label)
    existing_rows = table.read(without=label).selectExpr("*", "'stored' AS origin")
    return existing_rows.union(table.read_load(label).selectExpr("*", "'appended'"))
