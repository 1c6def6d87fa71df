"""Maintenance jobs for a populated target: full syncs, constraint and key changes, and SQL queries by table name."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from dimkeep.concurrency import run_concurrently
from dimkeep.functions.logic import any_of, struct
from dimkeep.functions.text import literal, lower_case
from dimkeep.jobs import loads, merges
from dimkeep.jobs.run import JobRun
from dimkeep.operators.fitting import fit
from dimkeep.operators.grouping import aggregate, value_counts, with_sql_columns
from dimkeep.operators.labels import map_labels
from dimkeep.operators.loading import alter, try_alter_table, build_validator
from dimkeep.operators.merge import diff_by_key
from dimkeep.operators.referential import change_keys, delete
from dimkeep.operators.skew import lookup_join
from dimkeep.operators.validation import Validator
from dimkeep.operators.verdicts import RulesBroken, get_flag_expressions, tally
from dimkeep.plans.dimensions import (
    INCOME_RULE,
    INITIAL_CHANNELS,
    INITIAL_CUSTOMER,
    MARITAL_RULE,
    MARITAL_STATUSES,
)
from dimkeep.plans.spec import CASCADE, ColumnSpec, ForeignKey, PrimaryKey, TableSpec
from dimkeep.sources.inputs import (
    CUSTOMERS_CORE,
    CUSTOMERS_EXT,
    MATCH_REVIEWS,
    STORED_CUSTOMERS,
)
from dimkeep.sources.scratch import materialize
from dimkeep.sources.small import create_small_dataframe
from dimkeep.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

Change = Callable[[TableSpec], TableSpec]

# Customer table migration: relax the schema first, then try to tighten it again.
CUSTOMER_MIGRATION: Sequence[Change] = (
    lambda spec: spec.alter_column("cust_income_level", width=50),
    lambda spec: spec.drop_constraint(MARITAL_RULE.name),
    lambda spec: spec.drop_constraint(INCOME_RULE.name),
    lambda spec: spec.drop_constraint(INCOME_RULE.name),
    lambda spec: spec.alter_column("cust_income_level", width=20),
    lambda spec: spec.add_constraint(MARITAL_RULE),
    lambda spec: spec.alter_column("cust_email", required=True),
    lambda spec: spec.alter_column("cust_income_level", width=30),
)

REVIEW = TableSpec(
    "review",
    columns=(
        ColumnSpec("pair_id", "bigint", required=True),
        ColumnSpec("left_cust_id", "bigint", required=True),
        ColumnSpec("right_cust_id", "bigint", required=True),
        ColumnSpec("same_person", "int"),
    ),
    constraints=(
        PrimaryKey("PK_REVIEW", ("pair_id",)),
        ForeignKey(
            "FK_REVIEW_LEFT", "left_cust_id", "customer", "cust_id", on_update=CASCADE
        ),
        ForeignKey(
            "FK_REVIEW_RIGHT", "right_cust_id", "customer", "cust_id", on_update=CASCADE
        ),
    ),
)

# Customer ids above this threshold are renumbered by subtracting it.
HIGH_ID_THRESHOLD = 8_000_000_000

MARITAL_CATEGORY_RULE = ForeignKey(
    "FK_CUSTOMER_MARITAL_CATEGORY", MARITAL_RULE.column, "marital_categories", "value"
)

# References tables by name only. Customers are pre-aggregated by country id before joining to the country name.
_TOTALS_BY_LABEL = """
    WITH per_country AS (
        SELECT country_id, count(*) AS n, sum(CAST(cust_credit_limit AS decimal(38,2))) AS credit
        FROM customer GROUP BY country_id)
    SELECT 'customer' AS table_name, country_name AS label, sum(n) AS n_rows, coalesce(sum(credit), 0) AS total_credit
    FROM per_country LEFT JOIN country USING (country_id) GROUP BY country_name
    UNION ALL SELECT 'country', country_region, count(*), NULL FROM country GROUP BY country_region
    UNION ALL SELECT 'channels', channel_class, count(*), NULL FROM channels GROUP BY channel_class
"""


def alter_table(
    spark: SparkSession,
    target: str,
    table_name: str,
    changes: Sequence[Change],
    as_of: date | None = None,
) -> DataFrame:
    """Apply schema changes to any stored table in order, rejecting each change that existing rows violate.

    Returns one row per ``step``: the ``outcome`` (applied, blocked or unknown_rule), whether it was
    ``applied``, and the number of violating rows (``n_blocking``).
    """
    table = Warehouse(spark, target).table(table_name)
    steps = [
        (step, *try_alter_table(table, change, as_of))
        for step, change in enumerate(changes, start=1)
    ]
    report = create_small_dataframe(
        spark, steps, "step int, outcome string, n_blocking bigint"
    )
    return report.selectExpr("*", "outcome = 'applied' AS applied")


def run_sql(spark: SparkSession, target: str, statement: str) -> DataFrame:
    """Register the target's tables as views and run a Spark SQL statement against them."""
    Warehouse(spark, target).create_views()
    return spark.sql(statement)


def sync_dimensions(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Atomically sync the country and customer dimensions to a new full extract, including deletes.

    If any candidate row violates a constraint, neither dimension changes and the table
    ``sync_rejections`` lists the violated constraints. Returns one row per table and source or
    stored ``id``: the ``action`` (invalid, insert, delete, update or keep), whether the sync was
    ``applied`` and whether the id is ``present`` afterwards.
    """
    run = JobRun(spark, source_dir, target_dir, as_of)
    countries = run.countries()
    customers = run.customers()
    new_countries = _validate_candidates(
        build_validator(countries, run.as_of), loads.COUNTRIES.candidates(run)
    )
    validator = build_validator(customers, run.as_of)
    validator.parents[countries.spec.name] = new_countries.select(
        "country_id"
    ).distinct()
    candidates = {
        countries: new_countries,
        customers: _validate_candidates(validator, loads.CUSTOMERS.candidates(run)),
    }

    audit_tasks = (
        partial(tally, df, table.spec, None, [get_flag_expressions(df)])
        for table, df in candidates.items()
    )
    violations = [
        (audit.table, *rule_count)
        for (audit,) in run_concurrently(spark, *audit_tasks)
        for rule_count in audit.broken.items()
    ]
    actions = {table: _plan_sync_actions(table, df) for table, df in candidates.items()}
    with run.warehouse.all_or_none():
        rejections = create_small_dataframe(
            spark, violations, "table_name string, rule_name string, n_rows bigint"
        )
        run.warehouse.save("sync_rejections", rejections)
        if violations:
            log.warning(
                "sync refused. Broken rules, with their tables and rows: %s", violations
            )
        else:
            run_concurrently(
                spark, *(partial(table.replace, df) for table, df in candidates.items())
            )

    def build_report(table: Table) -> DataFrame:
        stored_ids = table.read().selectExpr(
            f"{table.spec.primary_key.columns[0]} AS id", "true AS held"
        )
        return (
            actions[table]
            .join(stored_ids, "id", "left")
            .selectExpr(
                f"{literal(table.spec.name)} AS table_name",
                "id",
                "action",
                f"{not violations} AS applied",
                "held IS NOT NULL AS present",
            )
        )

    return build_report(countries).union(build_report(customers))


def migrate_stored_table(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Create and migrate a customer table, loading the stored rows that become valid after each step.

    The target must not have a customer table yet; use ``alter_table`` for an existing one. Returns
    one row per ``step``: the change's ``outcome`` and ``n_blocking``, the saved ``income_width`` and
    ``checks``, and the table's row count.
    """
    run = JobRun(spark, source_dir, target_dir, as_of)
    run.countries()
    target = run.warehouse.root
    table_name = run.warehouse.create(INITIAL_CUSTOMER).spec.name
    pending = run.read(STORED_CUSTOMERS)
    report_rows = []
    for step, change in enumerate([lambda spec: spec, *CUSTOMER_MIGRATION]):
        result = alter_table(spark, target, table_name, [change], run.as_of).first()
        table = Warehouse(spark, target).table(table_name)
        validated = materialize(
            build_validator(table, run.as_of).judge(pending), "waiting-customers"
        )
        table.append(fit(validated.filter("broken = ''"), table.spec))
        pending = validated.filter("broken != ''").drop("broken")

        width = table.spec.widths["cust_income_level"]
        checks = sorted(check.name for check in table.spec.checks)
        report_rows.append(
            (
                step,
                result.outcome,
                result.n_blocking,
                width,
                ",".join(checks),
                table.read().count(),
            )
        )
    schema = "step int, outcome string, n_blocking bigint, income_width int, checks string, n_stored bigint"
    return create_small_dataframe(spark, report_rows, schema)


def enforce_referential_actions(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Store the match reviews as a child table, then delete and renumber customers where its foreign keys allow.

    The steps are: truncate the table; keep only the extract's customers; delete those in neither the
    extract nor a review; renumber the high ids. Each is checked against the foreign keys saved with
    the table ``review``. Returns one row per ``step`` and customer it would delete or renumber: whether
    the step was ``accepted``, the resulting id (``id_after``) and the number of reviews referencing it.
    """
    run = JobRun(spark, source_dir, target_dir)
    customers = run.customers()
    extract_ids = run.read(CUSTOMERS_CORE).select("cust_id").distinct()
    valid_reviews = run.read(MATCH_REVIEWS)
    for fk in REVIEW.foreign_keys:
        valid_reviews = lookup_join(
            valid_reviews,
            customers.read().select("cust_id").toDF(fk.column),
            [fk.column],
            "left_semi",
        )
    reviews = run.warehouse.find(REVIEW.name) or run.warehouse.create(
        REVIEW, copy_of=valid_reviews
    )
    reports = []

    def run_step(
        affected: DataFrame, new_id_expr: str, change: Callable[[], None]
    ) -> None:
        accepted = _try_change(change)
        expected = affected.selectExpr(
            "cust_id", f"CAST({new_id_expr if accepted else 'cust_id'} AS bigint) AS id"
        )
        stored_ids = customers.read().selectExpr("cust_id AS id", "cust_id AS id_after")
        joined = expected.join(stored_ids, "id", "left").join(
            _count_reviews_per_customer(reviews).toDF("id", "n"), "id", "left"
        )
        outcome_exprs = (
            f"{accepted} AS accepted",
            "id_after",
            "coalesce(n, 0) AS n_reviews",
        )
        reports.append(
            joined.selectExpr(f"{len(reports) + 1} AS step", "cust_id", *outcome_exprs)
        )

    def join_extract(how: str) -> DataFrame:
        return customers.read().join(extract_ids, "cust_id", how)

    run_step(customers.read(), "NULL", customers.clear)
    run_step(
        join_extract("left_anti"),
        "NULL",
        partial(customers.replace, join_extract("left_semi")),
    )
    unreferenced = (
        join_extract("left_anti")
        .join(_count_reviews_per_customer(reviews), "cust_id", "left_anti")
        .select("cust_id")
    )
    run_step(unreferenced, "NULL", partial(delete, customers, unreferenced))
    high_id_rows = customers.read().filter(f"cust_id > {HIGH_ID_THRESHOLD}")
    new_key_expr = f"cust_id - {HIGH_ID_THRESHOLD}"
    key_map = high_id_rows.selectExpr(
        "cust_id AS old_key", f"{new_key_expr} AS new_key"
    )
    run_step(high_id_rows, new_key_expr, partial(change_keys, customers, key_map))
    return reduce(DataFrame.union, reports)


def query_dimensions_by_name(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Query dimension totals through SQL views, before and after loading channels and the feed.

    Returns the row count and the customers' total credit limit per ``stage``, table and ``label``
    (region, channel class or customer country). The views are registered in an isolated session so
    they don't shadow the caller's; ``Warehouse.create_views`` registers them in any session.
    """
    session = _create_isolated_session(spark)
    run = JobRun(session, source_dir, target_dir, as_of)
    run.customers()
    run.warehouse.ensure(INITIAL_CHANNELS)
    run.warehouse.create_views()
    before = session.sql(_TOTALS_BY_LABEL).selectExpr("'before' AS stage", "*")
    for load in (
        loads.load_channels,
        partial(merges.upsert_customers, as_of=run.as_of),
        merges.upsert_countries,
    ):
        _try_change(partial(load, session, source_dir, run.warehouse.root))
    return before.union(session.sql(_TOTALS_BY_LABEL).selectExpr("'after'", "*"))


def standardise_marital_statuses(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Map the stored marital statuses to their inferred categories and constrain the column to those values.

    The categories are saved in the table ``marital_categories``, referenced by a new foreign key. A
    status that is blank or too long to be a category is only trimmed and lowercased. Returns every
    customer's ``old_status``, new status and whether it ``changed``.
    """
    run = JobRun(spark, source_dir, target_dir)
    table = run.customers()
    fk = MARITAL_CATEGORY_RULE
    column = MARITAL_RULE.column
    sources = table.read(), run.read(CUSTOMERS_EXT), run.messages([column])
    statuses = reduce(DataFrame.union, (df.select(column) for df in sources))
    categories = _infer_marital_categories(statuses, table.spec.widths[column])

    existing = table.read().selectExpr(
        "*", f"{column} AS old_status", f"{_normalize_status(column)} AS label"
    )
    updated = with_sql_columns(
        lookup_join(existing, categories, ["label"]),
        {column: "coalesce(category, label)"},
    )
    with run.warehouse.all_or_none():
        table.replace(updated, notes=["old_status"])
        allowed = (
            categories.select("category")
            .union(table.read().select(column))
            .dropna()
            .distinct()
        )
        run.warehouse.save(fk.parent, allowed.toDF(fk.parent_column))
        # The new values must also satisfy the column's existing constraints.
        prior_spec = table.spec.row_rules_on(column)
        if prior_spec.constraints:
            Validator(prior_spec, build_validator(table).parents).audit(
                table.read()
            ).require_accepted()
        alter(
            table,
            (
                table.spec
                if fk in prior_spec.constraints
                else table.spec.add_constraint(fk)
            ),
        )
    saved = table.read(notes={"old_status": "string"})
    return saved.selectExpr(
        "cust_id", "old_status", column, f"NOT (old_status <=> {column}) AS changed"
    )


def _validate_candidates(validator: Validator, candidates: DataFrame) -> DataFrame:
    return materialize(fit(validator.flag(candidates), validator.spec), "candidates")


def _plan_sync_actions(table: Table, flagged: DataFrame) -> DataFrame:
    """Return the sync ``action`` for each ``id`` in the flagged candidates or the stored table."""
    (key,), columns = table.spec.primary_key.columns, flagged.drop("breaks").columns
    invalid_expr = (
        f"count(*) > 1 OR bool_or({any_of(get_flag_expressions(flagged).values())})"
    )
    value_struct = struct(name for name in columns if name != key)
    deduped = aggregate(
        flagged, [key], invalid=invalid_expr, row=f"first({value_struct})"
    ).select(key, "row.*", "invalid")
    action_expr = """CASE WHEN invalid THEN 'invalid'
                     WHEN status = 'source_only' THEN 'insert'
                     WHEN status = 'stored_only' THEN 'delete'
                     WHEN status = 'changed' THEN 'update'
                     ELSE 'keep' END"""
    return diff_by_key(deduped, table.read().select(*columns), key).selectExpr(
        f"{key} AS id", f"{action_expr} AS action"
    )


def _try_change(change: Callable[[], object]) -> bool:
    try:
        change()
    except RulesBroken as exc:
        log.warning("change refused. %s", exc)
        return False
    return True


def _count_reviews_per_customer(reviews: Table) -> DataFrame:
    referenced_ids = reviews.read().selectExpr(
        "explode(array_distinct(array(left_cust_id, right_cust_id))) AS cust_id"
    )
    return aggregate(referenced_ids, ["cust_id"], n_reviews="count(*)")


def _create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same configuration but its own temporary views."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def _normalize_status(status: str) -> str:
    return lower_case(f"trim({status})")


def _infer_marital_categories(statuses: DataFrame, width: int) -> DataFrame:
    """Map each normalized status (``label``) to a ``category``. Every category is itself a normalized status."""
    column = MARITAL_RULE.column
    counts = value_counts(statuses, [column]).selectExpr(
        "column_name", f"{_normalize_status('value')} AS label", "n_rows"
    )
    counts = materialize(counts.filter(f"length(label) <= {width}"), "statuses")
    mapping = map_labels(
        counts, declared=counts.filter(counts["label"].isin(*MARITAL_STATUSES))
    )
    return materialize(mapping.select("label", "category"), "categories")
