"""Build validation results from flagged rows: violation counts per batch, or violated rule names per row.

*Flagged* rows have a struct ``breaks`` with one boolean per row-level rule; see ``Validator.flag``. The
primary key is validated here, because it depends on the other rows and on existing data.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from dimkeep.functions.logic import any_null, any_of
from dimkeep.functions.text import concat_matching_names
from dimkeep.operators.fitting import stored_value_sql
from dimkeep.operators.grouping import aggregate, with_sql_columns
from dimkeep.operators.keys import find_key_conflicts
from dimkeep.operators.skew import lookup_join
from dimkeep.plans.spec import TableSpec

Flags = Mapping[str, str]


@dataclass(frozen=True)
class Audit:
    """Validation summary for a batch: counts of total rows, invalid rows and violations per rule."""

    table: str
    n_rows: int
    n_bad: int
    by_rule: Mapping[str, int]

    @property
    def accepted(self) -> bool:
        return self.n_bad == 0

    @property
    def broken(self) -> dict[str, int]:
        return {rule: n_rows for rule, n_rows in sorted(self.by_rule.items()) if n_rows}

    def require_accepted(self) -> None:
        if not self.accepted:
            raise RulesBroken(self)

    def __str__(self) -> str:
        if self.accepted:
            return f"{self.table}: all {self.n_rows} rows keep the rules"
        rules = ", ".join(f"{rule} ({n_rows})" for rule, n_rows in self.broken.items())
        return f"{self.table}: {self.n_bad} of {self.n_rows} rows break {rules}"


class RulesBroken(ValueError):
    """Raised when a write or schema change fails validation. The table is left unchanged."""

    def __init__(self, audit: Audit) -> None:
        super().__init__(audit)
        self.audit = audit


def get_flag_expressions(flagged: DataFrame, name: str = "breaks") -> dict[str, str]:
    """Map each rule name to the SQL expression for its violation flag."""
    return {rule: f"{name}.{rule}" for rule in flagged.schema[name].dataType.names}


def with_broken_rules(flagged: DataFrame) -> DataFrame:
    """Replace the flags with ``broken``, a sorted, comma-separated list of violated row-level rules."""
    return with_sql_columns(
        flagged, {"broken": concat_matching_names(get_flag_expressions(flagged))}
    ).drop("breaks")


def with_broken_insert_rules(
    flagged: DataFrame,
    spec: TableSpec,
    stored: DataFrame | None = None,
    index_df: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`with_broken_rules`, but also validate the primary key for an insert into ``stored``.

    Every row with a duplicate key is marked as a violation; there is no deduplication. Rows that are
    partitioned by a unique id avoid another shuffle if ``index_df`` provides, for each of them,
    that id followed by the key columns.
    """
    if spec.primary_key is None:
        return with_broken_rules(flagged)
    keys_df = _select_stored_keys(flagged if index_df is None else index_df, spec)
    existing_keys_df = None if stored is None else _select_stored_keys(stored, spec)
    conflicts_df = find_key_conflicts(
        keys_df, keys_df.columns, existing_keys_df
    ).selectExpr(*keys_df.columns, "true AS _clash")
    if index_df is None:
        joined_df = lookup_join(
            _select_stored_keys(flagged, spec, "*"),
            conflicts_df,
            keys_df.columns,
            skew_of=keys_df,
        )
    else:
        row_id = index_df.columns[0]
        conflict_rows_df = lookup_join(
            _select_stored_keys(index_df, spec, row_id),
            conflicts_df,
            keys_df.columns,
            "inner",
        )
        joined_df = flagged.join(conflict_rows_df, row_id, "left")
    violations_sql = concat_matching_names(
        get_flag_expressions(flagged) | {spec.primary_key.name: "_clash"}
    )
    return joined_df.selectExpr(
        *flagged.drop("breaks", "broken").columns, f"{violations_sql} AS broken"
    )


def tally(
    flagged: DataFrame,
    spec: TableSpec,
    stored: DataFrame | None,
    rule_sets: Sequence[Flags],
) -> list[Audit]:
    """Count the violations an insert into ``stored`` would cause under each rule set, in a single pass."""
    flags = [flag for rules in rule_sets for flag in rules.values()]
    invalid_conditions = [any_of(rules.values()) for rules in rule_sets]
    total_counts, conflict_counts = _count_rows(
        flagged, ["true", *flags, *invalid_conditions], spec, stored
    )
    audits = []
    for rules, is_invalid in zip(rule_sets, invalid_conditions):
        by_rule = {rule: total_counts[flag] for rule, flag in rules.items()}
        if spec.primary_key is not None:
            by_rule[spec.primary_key.name] = conflict_counts["true"]
        n_invalid = (
            total_counts[is_invalid]
            + conflict_counts["true"]
            - conflict_counts[is_invalid]
        )
        audits.append(Audit(spec.name, total_counts["true"], n_invalid, by_rule))
    return audits


def _count_rows(
    df: DataFrame, conditions: Sequence[str], spec: TableSpec, stored: DataFrame | None
) -> tuple[Counter[str], Counter[str]]:
    """Count the rows matching each condition, both overall and among rows with a duplicate key.

    Counts are pre-aggregated by key, which avoids joining each row back to its key's count.
    """
    aliases = {
        condition: f"_n{i}" for i, condition in enumerate(dict.fromkeys(conditions))
    }
    indicators = [
        f"CAST({condition} AS int) AS {alias}" for condition, alias in aliases.items()
    ]
    sums = {alias: f"sum({alias})" for alias in aliases.values()}
    if spec.primary_key is None:
        partial_counts_df = df.selectExpr("false AS _clash", *indicators)
    else:
        keyed_df = _select_stored_keys(df, spec, *indicators)
        if stored is not None:
            keyed_df = keyed_df.union(
                _select_stored_keys(stored, spec, *["0"] * len(indicators))
            )
        key_columns = keyed_df.columns[: len(spec.primary_key.columns)]
        partial_counts_df = aggregate(
            keyed_df,
            key_columns,
            _clash=f"count(*) > 1 AND NOT {any_null(key_columns)}",
            **sums,
        )
    counts = {False: Counter(), True: Counter()}
    for has_conflict, *totals in aggregate(
        partial_counts_df, ["_clash"], **sums
    ).collect():
        counts[has_conflict].update(dict(zip(aliases, totals)))
    return counts[False] + counts[True], counts[True]


def _select_stored_keys(df: DataFrame, spec: TableSpec, *extra_exprs: str) -> DataFrame:
    """Select the primary key as it would be stored (so "01" and "1" are the same number), then ``extra_exprs``."""
    types = dict(df.dtypes)
    key_exprs = (
        f"{stored_value_sql(spec.column(name), types[name]) if name in types else 'NULL'} AS _key_{name}"
        for name in spec.primary_key.columns
    )
    return df.selectExpr(*key_exprs, *extra_exprs)
