"""Jobs that evaluate, apply and suggest schema and constraint changes."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dimkeep.concurrency import run_concurrently
from dimkeep.functions.logic import explode_records
from dimkeep.functions.text import (
    trim_to_width,
    literal,
    concat_matching_names,
    exceeds_width,
)
from dimkeep.jobs.candidates import count_candidates_by_flags
from dimkeep.jobs.loads import LOAD_ORDER
from dimkeep.jobs.run import JobRun
from dimkeep.operators.fitting import cast_columns, fit
from dimkeep.operators.grouping import aggregate, value_counts
from dimkeep.operators.loading import alter
from dimkeep.operators.profiling import count_blocking_rows
from dimkeep.operators.rule_learning import (
    RuleSuggestion,
    suggest_rules,
    build_suggested_spec,
)
from dimkeep.operators.verdicts import get_flag_expressions
from dimkeep.plans.dimensions import (
    COUNTRY_RULE,
    CUSTOMER_STRING_COLUMNS,
    INCOME_RULE,
    INITIAL_CUSTOMER,
    MARITAL_RULE,
)
from dimkeep.plans.spec import NOT_NULL, ForeignKey
from dimkeep.sources.inputs import (
    CUSTOMER_FEED,
    CUSTOMERS_CORE,
    CUSTOMERS_EXT,
    STORED_CUSTOMERS,
)
from dimkeep.sources.scratch import materialize
from dimkeep.sources.small import create_small_dataframe

CANDIDATE_WIDTHS = (20, 25, 30, 50, 100, 200)

# Allowed values are stored in lookup tables, so the lists can be any size and grow without a schema change.
KNOWN_VALUE_RULES = (
    ForeignKey("FK_CUSTOMER_MARITAL", MARITAL_RULE.column, "marital_statuses", "value"),
    ForeignKey("FK_CUSTOMER_INCOME", INCOME_RULE.column, "income_levels", "value"),
)

_SUGGESTION_SCHEMA = """
    table_name string, column_name string, data_type string, required boolean, is_unique boolean,
    width int, allowed_values string, min_value decimal(38,0), max_value decimal(38,0),
    check_predicate string, n_rows bigint, n_null bigint, n_distinct bigint, suspected_slips string
"""


def alter_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dry-run width and nullability changes for each string column of the stored customers.

    ``n_blocking`` counts the rows that would block each change. The table is not modified.
    """
    customers = JobRun(spark, source_dir).read(STORED_CUSTOMERS)
    blocking_counts = count_blocking_rows(
        customers, CUSTOMER_STRING_COLUMNS, CANDIDATE_WIDTHS
    )
    return blocking_counts.selectExpr("*", "n_blocking = 0 AS accepted")


def drop_constraint(
    spark: SparkSession,
    source_dir: str,
    as_of: date | None = None,
    rule_name: str = MARITAL_RULE.name,
) -> DataFrame:
    """Count the extract's customers that violate each remaining initial rule after dropping ``rule_name``."""
    run = JobRun(spark, source_dir, as_of=as_of)
    spec = INITIAL_CUSTOMER.drop_constraint(rule_name)
    sources = run.offered(CUSTOMERS_CORE), run.offered(CUSTOMERS_EXT)
    flag_counts = count_candidates_by_flags(
        *sources,
        spec,
        lambda df, partial_spec, name: run.validator(partial_spec).flag(df, name),
    )
    count_exprs = {
        rule: f"sum(IF({flag}, n_rows, 0))"
        for rule, flag in get_flag_expressions(flag_counts).items()
    }
    if spec.primary_key:
        count_exprs[spec.primary_key.name] = (
            "IF(_id IS NOT NULL AND sum(n_rows) > 1, sum(n_rows), 0)"
        )
    totals = (
        {"rule_name": literal(rule), "n_rows": f"coalesce(sum({rule}), 0)"}
        for rule in sorted(count_exprs)
    )
    return aggregate(flag_counts, ["_id"], **count_exprs).selectExpr(
        explode_records(totals)
    )


def drop_constraint_impact(
    spark: SparkSession, source_dir: str, as_of: date | None = None
) -> DataFrame:
    """Report the impact of individually dropping each named row rule of the initial table.

    ``n_breaking`` counts messages that violate the rule, ``n_freed`` those that violate only that rule,
    and ``n_still_bad`` all messages that would still be rejected. The primary key is not validated.
    """
    run = JobRun(spark, source_dir, as_of=as_of)
    validator = run.validator(INITIAL_CUSTOMER)
    violation_count_expr = " + ".join(
        f"CAST(breaks.{rule} AS int)" for rule in validator.row_rules
    )
    flagged = validator.flag(run.read(CUSTOMER_FEED))
    rejected = flagged.selectExpr(
        "feed_id", "breaks.*", f"{violation_count_expr} AS n_broken"
    ).filter("n_broken > 0")
    impacts = (
        {
            "rule_name": literal(rule.name),
            "n_breaking": f"count_if({rule.name})",
            "n_freed": f"count_if({rule.name} AND n_broken = 1)",
            "n_still_bad": f"count(*) - count_if({rule.name} AND n_broken = 1)",
        }
        for rule in [*INITIAL_CUSTOMER.foreign_keys, *INITIAL_CUSTOMER.checks]
    )
    return rejected.distinct().selectExpr(explode_records(impacts))


def relaxation_plan(
    spark: SparkSession, source_dir: str, as_of: date | None = None
) -> DataFrame:
    """Greedily order the initial table's constraint relaxations so each step accepts the most messages.

    A relaxation drops a check or a column's width limit; required columns and the foreign key are
    never relaxed. Spark counts messages per set of violations, and the driver chooses the order from
    those counts. The number of sets is bounded by the table definition, regardless of data volume.
    """
    run = JobRun(spark, source_dir, as_of=as_of)
    violation_exprs = {
        check.name: f"breaks.{check.name}" for check in INITIAL_CUSTOMER.checks
    }
    violation_exprs |= {
        name: exceeds_width(name, width)
        for name, width in INITIAL_CUSTOMER.widths.items()
    }
    flagged = run.validator(INITIAL_CUSTOMER).flag(run.read(CUSTOMER_FEED))
    eligible = flagged.filter(
        f"NOT breaks.{NOT_NULL} AND NOT breaks.{COUNTRY_RULE.name}"
    )
    messages = eligible.selectExpr(
        "feed_id", f"{concat_matching_names(violation_exprs)} AS obstacles"
    ).distinct()
    counts = aggregate(messages, ["obstacles"], n_rows="count(*)").collect()
    pattern_counts = {
        frozenset(names.split(",")) - {""}: n_rows for names, n_rows in counts
    }
    schema = "step int, relaxation string, n_gained bigint, n_admitted bigint"
    return create_small_dataframe(
        spark,
        _plan_greedy_relaxations(Counter(pattern_counts), set(violation_exprs)),
        schema,
    )


def replace_domain_constraints(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Restrict marital status and income level to the stored values, and check the feed against them.

    The new rules are added to the customer table's existing constraints. Returns every stored or
    incoming value with ``n_stored``, ``n_feed`` and whether the new rules allow it.
    """
    run = JobRun(spark, source_dir, target_dir)
    table = run.customers()
    columns = [rule.column for rule in KNOWN_VALUE_RULES]
    stored = table.read().selectExpr(*columns, "true AS is_stored")
    incoming = fit(run.messages(columns), table.spec).selectExpr(*columns, "false")
    counts = aggregate(
        value_counts(stored.union(incoming), columns, by=["is_stored"]).filter(
            "value IS NOT NULL"
        ),
        ["column_name", "value"],
        n_stored="sum(IF(is_stored, n_rows, 0))",
        n_feed="sum(IF(is_stored, 0, n_rows))",
        allowed="bool_or(is_stored)",
    )
    counts = materialize(counts, "domain-values")

    def save_lookup(rule: ForeignKey) -> None:
        allowed_values = counts.filter(
            f"allowed AND column_name = {literal(rule.column)}"
        )
        # Validation uses conformed values, so save a value padded beyond its width both as stored and trimmed.
        variants_expr = f"explode(array(value, {trim_to_width('value', table.spec.widths[rule.column])})) AS {rule.parent_column}"
        run.warehouse.save(
            rule.parent, allowed_values.selectExpr(variants_expr).distinct()
        )

    run_concurrently(spark, *(partial(save_lookup, rule) for rule in KNOWN_VALUE_RULES))
    spec = table.spec
    for rule in KNOWN_VALUE_RULES:
        spec = spec if rule in spec.constraints else spec.add_constraint(rule)
    alter(table, spec)
    return counts


def suggest_table_rules(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Suggest initial rules for the three dimensions that their candidate rows satisfy.

    Each suggested spec is saved as an empty table ``suggested_<dimension>``, ready for a trial load.
    Returns one row per table and column: whether it is required or unique, a width, allowed values
    (as a JSON array) or a range, the matching check, and the supporting counts. ``suspected_slips`` is
    a JSON object mapping suspected typos among the allowed values to their corrections. Year ranges
    are capped at the as-of year.
    """
    run = JobRun(spark, source_dir, target_dir, as_of)
    candidates = [
        cast_columns(dim.candidates(run), dim.stages[0].types).drop("failed")
        for dim in LOAD_ORDER
    ]
    suggestions_per_table = run_concurrently(
        spark, *(partial(suggest_rules, df, run.as_of.year) for df in candidates)
    )
    report = []
    for dimension, suggestions in zip(LOAD_ORDER, suggestions_per_table):
        spec = build_suggested_spec(f"suggested_{dimension.name}", suggestions)
        alter(run.warehouse.ensure(spec), spec)
        report += [
            (dimension.name, *_suggestion_to_row(suggestion))
            for suggestion in suggestions
        ]
    return create_small_dataframe(spark, report, _SUGGESTION_SCHEMA)


def _suggestion_to_row(suggestion: RuleSuggestion) -> tuple:
    column = suggestion.column
    values = suggestion.allowed_values
    return (
        column.name,
        column.data_type,
        column.required,
        suggestion.is_unique,
        column.width,
        values and json.dumps(values, ensure_ascii=False),
        *(suggestion.value_range or (None, None)),
        suggestion.predicate,
        suggestion.n_rows,
        suggestion.n_null,
        suggestion.n_distinct,
        (
            json.dumps(suggestion.slips, ensure_ascii=False, sort_keys=True)
            if suggestion.slips
            else None
        ),
    )


def _plan_greedy_relaxations(
    pattern_counts: Counter[frozenset[str]], active_rules: set[str]
) -> Iterator[tuple]:
    """Relax one rule at a time, choosing the one that is the only remaining violation for the most rows."""
    for step in range(1, len(active_rules) + 1):
        gains = {
            name: pattern_counts[frozenset([name])] for name in sorted(active_rules)
        }
        best_rule = max(gains, key=gains.get)
        active_rules = active_rules - {best_rule}
        updated_counts: Counter[frozenset[str]] = Counter()
        for violations, n_rows in pattern_counts.items():
            updated_counts[violations - {best_rule}] += n_rows
        pattern_counts = updated_counts
        yield step, best_rule, gains[best_rule], pattern_counts[frozenset()]
