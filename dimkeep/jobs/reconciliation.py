"""Reconcile the sources with each other and with the stored dimension.

These jobs audit the customer merge without running it. Each side is aggregated by id before the
join, so an id duplicated on both sides multiplies two counts instead of causing quadratic join fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimkeep.jobs.candidates import (
    MERGED_GENDER,
    select_customer_columns,
    prepare_core,
    prepare_extension,
)
from dimkeep.jobs.run import JobRun
from dimkeep.operators.fitting import fit
from dimkeep.operators.grouping import aggregate
from dimkeep.operators.merge import diff_by_key
from dimkeep.operators.profiling import audit_left_join
from dimkeep.plans.dimensions import CUSTOMER
from dimkeep.sources.inputs import (
    CUSTOMER_FEED,
    CUSTOMERS_CORE,
    CUSTOMERS_EXT,
    DEMOGRAPHICS_FEED,
    STORED_CUSTOMERS,
)


def source_join_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the matches, dropped rows and fan-out from joining the two extracts and the two feeds."""
    run = JobRun(spark, source_dir)
    extract_audit = audit_left_join(
        run.read(CUSTOMERS_CORE), run.read(CUSTOMERS_EXT), "cust_id"
    )
    feed_audit = audit_left_join(
        run.read(CUSTOMER_FEED), run.read(DEMOGRAPHICS_FEED), "cust_id"
    )
    return extract_audit.selectExpr("'extract' AS source_pair", "*").union(
        feed_audit.selectExpr("'feed'", "*")
    )


def gender_precedence_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the merged customers per pair of source genders, and show which value the merge keeps."""
    run = JobRun(spark, source_dir)
    core = aggregate(
        prepare_core(run.read(CUSTOMERS_CORE)),
        ["cust_id", "core_gender"],
        n_core="count(*)",
    )
    extension = aggregate(
        prepare_extension(run.read(CUSTOMERS_EXT)),
        ["cust_id", "ext_gender"],
        n_ext="count(*)",
    )
    pairs = aggregate(
        core.join(extension, "cust_id", "left"),
        ["n_ext IS NOT NULL AS matched", "core_gender", "ext_gender"],
        n_rows="sum(n_core * coalesce(n_ext, 1))",
    )
    return pairs.selectExpr(
        "matched",
        "core_gender",
        "ext_gender",
        f"{MERGED_GENDER} AS merged_gender",
        "coalesce(core_gender != ext_gender, false) AS conflict",
        "n_rows",
    )


def reconcile_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each stored customer, column by column, with what the current extracts would load.

    ``status`` is ``ambiguous`` for an id with multiple candidates, otherwise ``source_only``,
    ``stored_only``, ``changed`` or ``same``.
    """
    run = JobRun(spark, source_dir)
    core = _aggregate_by_id(prepare_core(run.read(CUSTOMERS_CORE)), "n_core")
    extension = _aggregate_by_id(prepare_extension(run.read(CUSTOMERS_EXT)), "n_ext")
    joined = core.join(extension, "cust_id", "left")
    source = fit(
        select_customer_columns(joined, "greatest(n_core, n_ext) > 1 AS repeated"),
        CUSTOMER,
    )
    return diff_by_key(source, run.read(STORED_CUSTOMERS), "cust_id").selectExpr(
        "cust_id",
        "IF(repeated, 'ambiguous', status) AS status",
        "IF(repeated, '', changed_columns) AS changed_columns",
    )


def reconcile_control_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare row counts and credit totals per country between the extracts and the dimension."""
    run = JobRun(spark, source_dir)
    core = aggregate(
        run.read(CUSTOMERS_CORE), ["cust_id", "country_id"], n_core="count(*)"
    )
    extension = aggregate(
        fit(run.read(CUSTOMERS_EXT), CUSTOMER),
        ["cust_id"],
        n_ext="count(*)",
        credit="sum(cust_credit_limit)",
    )
    source = core.join(extension, "cust_id", "left").selectExpr(
        "country_id",
        "n_core * coalesce(n_ext, 1) AS n_source",
        "n_core * credit AS source_credit",
    )
    stored = run.read(STORED_CUSTOMERS).selectExpr(
        "country_id", "1L AS n_stored", "cust_credit_limit AS stored_credit"
    )
    totals = aggregate(
        source.unionByName(stored, allowMissingColumns=True),
        ["country_id"],
        n_source="coalesce(sum(n_source), 0)",
        n_stored="coalesce(sum(n_stored), 0)",
        source_credit="CAST(coalesce(sum(source_credit), 0) AS decimal(38,2))",
        stored_credit="CAST(coalesce(sum(stored_credit), 0) AS decimal(38,2))",
    )
    return totals.selectExpr(
        "*", "n_source = n_stored AND source_credit = stored_credit AS balanced"
    )


def _aggregate_by_id(df: DataFrame, count_column: str) -> DataFrame:
    """Return each non-null id's row count and first values, which are only meaningful if the count is 1."""
    first_value_exprs = {
        name: f"first({name})" for name in df.columns if name != "cust_id"
    }
    rows_with_id = df.filter("cust_id IS NOT NULL")
    return aggregate(
        rows_with_id, ["cust_id"], **first_value_exprs, **{count_column: "count(*)"}
    )
