"""Jobs that delete countries and update country ids while preserving referential integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimkeep.concurrency import run_concurrently
from dimkeep.jobs.run import JobRun
from dimkeep.operators.grouping import aggregate
from dimkeep.operators.referential import (
    change_keys,
    validate_deletes,
    validate_rekeys,
    count_child_references,
    plan_rekeys,
)
from dimkeep.operators.skew import lookup_join
from dimkeep.plans.dimensions import COUNTRY_RULE
from dimkeep.plans.spec import TableSpec
from dimkeep.sources.inputs import (
    COUNTRY_DELETES,
    COUNTRY_REKEYS,
    STORED_COUNTRIES,
    STORED_CUSTOMERS,
)
from dimkeep.sources.scratch import materialize

REKEY_OUTCOMES = TableSpec.of_types(
    "rekey_outcomes", request_id="bigint", outcome="string"
)


def delete_no_action(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Apply country delete requests with ON DELETE NO ACTION semantics.

    A request is rejected in full if a customer references any of its countries. The referencing
    customers are written to the ``delete_blockers`` table. Returns one row per request and country
    with ``found``, ``n_customers``, ``accepted`` and ``remains``.
    """
    run = JobRun(spark, source_dir, target_dir)
    countries = run.countries()
    customers = run.customers().read()
    reference_counts = materialize(
        count_child_references(countries.read(), customers, COUNTRY_RULE),
        "country-usage",
    )
    outcomes = validate_deletes(
        run.read(COUNTRY_DELETES).toDF("request_id", "key"), reference_counts
    )
    outcomes = outcomes.withColumnsRenamed(
        {"key": "country_id", "n_children": "n_customers"}
    )
    with run.warehouse.all_or_none():
        outcomes = run.warehouse.save("delete_verdicts", outcomes)
        blockers = lookup_join(
            customers, outcomes.filter("n_customers > 0"), ["country_id"], "inner"
        )
        remaining_countries = countries.read().join(
            outcomes.filter("accepted"), "country_id", "left_anti"
        )
        run_concurrently(
            spark,
            lambda: run.warehouse.save(
                "delete_blockers",
                blockers.select("request_id", "country_id", "cust_id"),
            ),
            lambda: countries.replace(remaining_countries),
        )
    return outcomes


def update_cascade(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Apply country rekey requests in order and cascade the accepted changes to customers.

    Outcomes are recorded in the ``rekey_outcomes`` table, so later runs on the same target process
    only new requests. The outcomes and both tables are updated atomically. Returns every customer
    with its old and new country id and its current country name.
    """
    run = JobRun(spark, source_dir, target_dir)
    countries = run.countries()
    customers = run.customers()
    outcomes = run.warehouse.ensure(REKEY_OUTCOMES)
    pending_requests = _read_rekey_requests(run).join(
        outcomes.read(), "request_id", "left_anti"
    )
    plan = plan_rekeys(
        pending_requests, countries.read().selectExpr("country_id AS key")
    )
    if plan.key_map.isEmpty():
        outcomes.append(plan.outcomes)
        rekeyed_customers = customers.read().selectExpr(
            "*", "country_id AS old_country_id"
        )
    else:
        with run.warehouse.all_or_none():
            run_concurrently(
                spark,
                lambda: outcomes.append(plan.outcomes),
                lambda: change_keys(countries, plan.key_map),
            )
        rekeyed_customers = customers.read(notes={"old_country_id": "bigint"})
    enriched_customers = lookup_join(
        rekeyed_customers, countries.read(), ["country_id"]
    )
    return enriched_customers.select(
        "cust_id", "old_country_id", "country_id", "country_name"
    )


def check_country_rekeys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dry run: validate each rekey request independently against the stored tables and count affected rows."""
    run = JobRun(spark, source_dir)
    requests = _read_rekey_requests(run)
    countries = run.read(STORED_COUNTRIES)
    outcomes = validate_rekeys(requests, countries.selectExpr("country_id AS key"))
    reference_counts = count_child_references(
        countries, run.read(STORED_CUSTOMERS), COUNTRY_RULE
    )
    changed_keys = requests.filter("old_key != new_key").join(
        reference_counts.toDF("old_key", "n"), "old_key"
    )
    affected_counts = aggregate(
        changed_keys, ["request_id"], n_countries="count(*)", n_customers="sum(n)"
    )
    return outcomes.join(affected_counts, "request_id", "left").selectExpr(
        "request_id",
        "outcome",
        "IF(outcome = 'accepted', coalesce(n_countries, 0), 0) AS n_countries",
        "IF(outcome = 'accepted', coalesce(n_customers, 0), 0) AS n_customers",
    )


def _read_rekey_requests(run: JobRun) -> DataFrame:
    return run.read(COUNTRY_REKEYS).toDF("request_id", "old_key", "new_key")
