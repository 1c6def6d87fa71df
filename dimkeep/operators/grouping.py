"""Projection, aggregation, deduplication and join helpers shared across operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dimkeep.functions.logic import explode_records, struct
from dimkeep.functions.text import literal


def with_sql_columns(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from SQL expressions in a single projection."""
    names = dict.fromkeys([*df.columns, *exprs])
    return df.selectExpr(
        *(f"{exprs[name]} AS {name}" if name in exprs else name for name in names)
    )


def aggregate(df: DataFrame, by: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by columns or aliased expressions and compute the named SQL aggregates."""
    agg_exprs = (expr(f"{measure} AS {name}") for name, measure in measures.items())
    return df.groupBy(*map(expr, by)).agg(*agg_exprs)


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key. Nulls sort first."""
    return _select_one_per_key(
        df, key_cols, lambda row_struct: f"max_by({row_struct}, {struct(order)})"
    )


def deduplicate_by_id(df: DataFrame, id_col: str) -> DataFrame:
    """Keep one row per ID, assuming rows with the same ID are identical. The result is partitioned by ID."""
    return _select_one_per_key(df, [id_col], lambda row_struct: f"first({row_struct})")


def _select_one_per_key(
    df: DataFrame, key_cols: Sequence[str], build_agg_expr: Callable[[str], str]
) -> DataFrame:
    # Partial aggregation reduces a hot key to one row before the shuffle. Aggregating the row as one
    # struct takes half the time of ``dropDuplicates``, which aggregates each column separately.
    row_struct = struct(name for name in df.columns if name not in key_cols)
    deduplicated_df = aggregate(df, key_cols, _row=build_agg_expr(row_struct))
    return deduplicated_df.selectExpr(
        *(name if name in key_cols else f"_row.{name}" for name in df.columns)
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows`` per ``by``, ``column_name`` and ``value`` (as a string, including null) in one scan."""
    records = (
        {"column_name": literal(name), "value": f"CAST({name} AS string)"}
        for name in columns
    )
    unpivoted_df = df.selectExpr(*by, explode_records(records))
    return aggregate(unpivoted_df, [*by, "column_name", "value"], n_rows="count(*)")


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join using null-safe equality on the join keys. Supports inner, left, semi and anti joins."""
    right_aliases = {name: f"_right_{name}" for name in on}
    join_condition = expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )
