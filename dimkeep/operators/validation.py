"""Validate rows against a table's rules.

A *row-level rule* needs only the row and the parent tables: NOT_NULL, LENGTH, TYPE, foreign keys and
checks. The primary key also depends on the other incoming rows and on existing data. Rules apply to
the values as they would be stored, that is, cast to their types and fitted to their widths.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from dimkeep.functions.dates import today
from dimkeep.functions.logic import any_null, any_of, named_struct, explode_records
from dimkeep.functions.numbers import is_safe_cast
from dimkeep.functions.text import any_exceeds_width, literal
from dimkeep.operators.fitting import (
    fit,
    evaluate_on_stored_values,
    stored_value_sql,
    with_missing_columns,
    normalize_column_case,
)
from dimkeep.operators.grouping import with_sql_columns
from dimkeep.operators.skew import lookup_join
from dimkeep.operators.verdicts import (
    Audit,
    Flags,
    get_flag_expressions,
    with_broken_insert_rules,
    with_broken_rules,
    tally,
)
from dimkeep.plans.spec import LENGTH, NOT_NULL, TYPE, TableSpec


class Validator:
    """Validates rows against a table's rules, given its parent tables and an as-of date (today by default).

    ``parents`` maps the table name in each foreign key to that table's DataFrame, with one row per key.
    """

    def __init__(
        self,
        spec: TableSpec,
        parents: Mapping[str, DataFrame] | None = None,
        as_of: date | None = None,
    ) -> None:
        self.spec = spec
        self.parents = dict(parents or {})
        self.as_of = as_of or today()
        missing = sorted(
            {rule.parent for rule in spec.foreign_keys} - set(self.parents)
        )
        if missing:
            raise ValueError(
                f"{spec.name} cannot be judged without {', '.join(missing)}"
            )

    @property
    def row_rules(self) -> list[str]:
        """The names of the row-level rules that apply to input that already has the table's types."""
        constraints = [*self.spec.foreign_keys, *self.spec.checks]
        return [NOT_NULL, LENGTH, *(rule.name for rule in constraints)]

    def flag(self, df: DataFrame, name: str = "breaks") -> DataFrame:
        """Return the input rows plus a struct with one non-null violation flag per row-level rule."""
        df = normalize_column_case(df, self.spec)
        spec = self.spec
        complete_df = with_missing_columns(df, self.spec)
        types = dict(complete_df.dtypes)
        predicates = {
            NOT_NULL: any_null(spec.required_columns),
            LENGTH: any_exceeds_width(spec.widths),
        }
        cast_failures = [
            f"{column.name} IS NOT NULL AND {stored_value_sql(column, types[column.name])} IS NULL"
            for column in spec.columns
            if not is_safe_cast(types[column.name], column.data_type)
        ]
        if cast_failures:
            predicates[TYPE] = any_of(cast_failures)
        stored_value_exprs = {
            f"_{check.name}": check.fails(self.as_of) for check in spec.checks
        }
        stored_value_exprs |= {
            f"_{rule.name}": rule.column for rule in spec.foreign_keys
        }

        # Evaluate the predicates before the joins so that a later filter on them does not compute them twice.
        checked_df = with_sql_columns(
            complete_df,
            {f"_{rule}": predicate for rule, predicate in predicates.items()},
        )
        checked_df = evaluate_on_stored_values(checked_df, spec, stored_value_exprs)
        flags = {
            rule: f"_{rule}"
            for rule in [*predicates, *(check.name for check in spec.checks)]
        }
        for rule in spec.foreign_keys:
            join_key = f"_{rule.name}"
            match_col = f"_{rule.name}_found"
            parent_df = self.parents[rule.parent].selectExpr(
                f"{rule.parent_column} AS {join_key}", f"true AS {match_col}"
            )
            checked_df = lookup_join(checked_df, parent_df, [join_key])
            flags[rule.name] = f"{join_key} IS NOT NULL AND {match_col} IS NULL"
        return checked_df.selectExpr(*df.columns, f"{named_struct(flags)} AS {name}")

    def judge(self, df: DataFrame) -> DataFrame:
        """Return the input rows plus ``broken``, a comma-separated list of violated row-level rules."""
        return with_broken_rules(self.flag(df))

    def judge_insert(self, df: DataFrame, stored: DataFrame | None = None) -> DataFrame:
        """Like :meth:`judge`, but also validate the primary key for an insert into ``stored``."""
        return with_broken_insert_rules(self.flag(df), self.spec, stored)

    def valid_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows that pass all row-level rules, conformed to the table's schema."""
        flagged_df = self.flag(df)
        valid_df = flagged_df.filter(
            f"NOT {any_of(get_flag_expressions(flagged_df).values())}"
        ).drop("breaks")
        return fit(valid_df, self.spec)

    def breaches(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return one row per row-level rule violation, with the ``keep`` columns and ``rule_name``."""
        flagged_df = self.flag(df)
        flags = get_flag_expressions(flagged_df)
        records = (
            {"rule_name": literal(rule), "_hit": flag} for rule, flag in flags.items()
        )
        invalid_df = flagged_df.filter(any_of(flags.values()))
        return (
            invalid_df.selectExpr(*keep, explode_records(records))
            .filter("_hit")
            .drop("_hit")
        )

    def audit(self, df: DataFrame, stored: DataFrame | None = None) -> Audit:
        """Count the violations that inserting ``df`` into ``stored`` would cause, in a single pass."""
        flagged_df = self.flag(df)
        return tally(flagged_df, self.spec, stored, [get_flag_expressions(flagged_df)])[
            0
        ]


def flag_stages(
    validators: Sequence[Validator], df: DataFrame
) -> tuple[DataFrame, list[Flags]]:
    """Flag violations under successive schema stages of one table, which share parents and an as-of date.

    Returns the flagged DataFrame and each stage's flags. A stage that only drops rules reuses earlier flags.
    """
    stage_flags: list[Flags] = []
    for stage, validator in enumerate(validators):
        dropped_rules = (
            validator.spec.dropped_from(validators[stage - 1].spec) if stage else None
        )
        if dropped_rules is None:
            df = validator.flag(df, f"breaks_at_{stage}")
            stage_flags.append(get_flag_expressions(df, f"breaks_at_{stage}"))
        else:
            stage_flags.append(
                {
                    rule: flag
                    for rule, flag in stage_flags[-1].items()
                    if rule not in dropped_rules
                }
            )
    return df, stage_flags
