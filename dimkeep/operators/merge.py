"""Merge and compare keyed tables. Both sides have one row per key unless stated otherwise."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from dimkeep.functions.logic import any_of, struct
from dimkeep.functions.text import concat_matching_names, exceeds_width
from dimkeep.operators.fitting import fit
from dimkeep.operators.grouping import aggregate, with_sql_columns
from dimkeep.operators.skew import fits_broadcast, lookup_join
from dimkeep.operators.validation import Validator


def upsert(
    target_df: DataFrame, changes_df: DataFrame, key: str, compared: Sequence[str]
) -> DataFrame:
    """Overwrite matching target rows in full, including nulls, and insert rows with new keys.

    Adds ``action``: inserted, updated if any of the ``compared`` columns changed, or unchanged.
    Columns present only in ``changes_df`` are passed through, and are null for rows without a change.
    """
    value_columns = [name for name in target_df.columns if name != key]
    passthrough_columns = [
        name for name in changes_df.columns if name not in target_df.columns
    ]
    change_exprs = [
        name if name in changes_df.columns else f"NULL AS {name}"
        for name in value_columns
    ]
    old_df = target_df.selectExpr(key, f"{struct(value_columns)} AS _old")
    new_df = changes_df.selectExpr(
        key, f"{struct(change_exprs)} AS _new", *passthrough_columns
    )
    is_unchanged = " AND ".join(
        f"_new.{name} <=> _old.{name}" for name in compared if name != key
    )
    action_expr = f"""CASE WHEN _old IS NULL THEN 'inserted'
                      WHEN _new IS NULL OR {is_unchanged} THEN 'unchanged'
                      ELSE 'updated' END"""
    change_keys_df = changes_df.select(key)
    if fits_broadcast(change_keys_df):
        # Broadcast the change keys to avoid shuffling the many rows without a change.
        matched_df, unmatched_df = (
            lookup_join(old_df, change_keys_df, [key], how)
            for how in ("left_semi", "left_anti")
        )
        joined_df = matched_df.join(new_df, key, "full").unionByName(
            unmatched_df, allowMissingColumns=True
        )
    else:
        joined_df = old_df.join(new_df, key, "full")
    merged_df = joined_df.selectExpr(
        key,
        "coalesce(_new, _old) AS _row",
        *passthrough_columns,
        f"{action_expr} AS action",
    )
    return merged_df.selectExpr(key, "_row.*", *passthrough_columns, "action")


def diff_by_key(source_df: DataFrame, target_df: DataFrame, key: str) -> DataFrame:
    """Return ``status`` and the sorted, comma-separated ``changed_columns`` for each key on either side.

    The status is source_only, stored_only, changed or same, using null-safe equality. Columns present
    only in ``source_df`` are passed through.
    """
    value_columns = [name for name in target_df.columns if name != key]
    passthrough_columns = [
        name for name in source_df.columns if name not in target_df.columns
    ]
    new_df = source_df.selectExpr(
        key, f"{struct(value_columns)} AS _new", *passthrough_columns
    )
    old_df = target_df.selectExpr(key, f"{struct(value_columns)} AS _old")
    status_expr = """CASE WHEN _old IS NULL THEN 'source_only'
                     WHEN _new IS NULL THEN 'stored_only'
                     WHEN _new <=> _old THEN 'same'
                     ELSE 'changed' END"""
    changed_columns_expr = concat_matching_names(
        {name: f"NOT (_new.{name} <=> _old.{name})" for name in value_columns}
    )
    joined_df = new_df.join(old_df, key, "full").selectExpr(
        "*", f"{status_expr} AS status"
    )
    return joined_df.selectExpr(
        key,
        *passthrough_columns,
        "status",
        f"IF(status = 'changed', {changed_columns_expr}, '') AS changed_columns",
    )


def majority_vote(
    votes_df: DataFrame, key: str, value_columns: Sequence[str]
) -> DataFrame:
    """Return the most frequent value combination per key, with ``n_votes``. Ties go to the smallest values."""
    counts_df = aggregate(votes_df, [key, *value_columns], n_votes="count(*)")
    winners_df = aggregate(
        counts_df, [key], _best=f"min({struct(['-n_votes AS rank', *value_columns])})"
    )
    return winners_df.selectExpr(
        key, *(f"_best.{name}" for name in value_columns), "-_best.rank AS n_votes"
    )


def nullify_invalid_values(
    updates_df: DataFrame, validator: Validator, columns: Sequence[str]
) -> DataFrame:
    """Conform the columns to the table spec and replace invalid values with null.

    Values are validated individually, so an invalid value does not affect the rest of its row.
    """
    spec = validator.spec
    rules = [
        rule for rule in [*spec.checks, *spec.foreign_keys] if rule.column in columns
    ]
    flagged_df = Validator(
        replace(spec, constraints=rules), validator.parents, validator.as_of
    ).flag(fit(updates_df, spec))

    def build_nullify_expr(name: str) -> str:
        violations = [f"breaks.{rule.name}" for rule in rules if rule.column == name]
        if name in spec.widths:
            violations.append(exceeds_width(name, spec.widths[name]))
        return f"IF({any_of(violations)}, NULL, {name})"

    return with_sql_columns(
        flagged_df, {name: build_nullify_expr(name) for name in columns}
    ).drop("breaks")


def apply_partial_updates(
    target_df: DataFrame,
    updates_df: DataFrame,
    key: str,
    order: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Set each column to its latest non-null value from any number of partial updates per key.

    Adds ``n_changed``, the number of columns that changed. Updates for unknown keys are ignored.
    """
    latest_exprs = {
        f"_new_{name}": f"max_by({name}, IF({name} IS NULL, NULL, {struct(order)}))"
        for name in columns
    }
    latest_df = aggregate(
        updates_df.filter(f"{key} IS NOT NULL"), [key], **latest_exprs
    )
    update_exprs = {name: f"coalesce(_new_{name}, {name})" for name in columns}
    change_flags = (
        f"CAST(NOT ({expr} <=> {name}) AS int)" for name, expr in update_exprs.items()
    )
    return target_df.join(latest_df, key, "left").selectExpr(
        *(f"{update_exprs.get(name, name)} AS {name}" for name in target_df.columns),
        f"{' + '.join(change_flags)} AS n_changed",
    )


def build_golden_records(
    members_df: DataFrame,
    group_column: str,
    key: str,
    columns: Sequence[str],
    atomic_columns: Sequence[str],
) -> DataFrame:
    """Merge each group into one golden record, ranking rows by fewest nulls, then smallest key.

    The ``atomic_columns`` all come from the top-ranked row, including nulls, because mixing values from
    different rows would be inconsistent. Each of the other ``columns`` takes its top-ranked non-null value.
    """
    null_count_expr = " + ".join(f"CAST({name} IS NULL AS int)" for name in columns)
    ranked_df = members_df.selectExpr(
        group_column, *columns, f"struct({null_count_expr}, {key}) AS _rank"
    )

    def build_survivorship_expr(name: str) -> str:
        rank_expr = (
            "_rank" if name in atomic_columns else f"IF({name} IS NULL, NULL, _rank)"
        )
        return f"min_by({name}, {rank_expr})"

    return aggregate(
        ranked_df,
        [group_column],
        **{name: build_survivorship_expr(name) for name in columns},
        n_members="count(*)",
    )
