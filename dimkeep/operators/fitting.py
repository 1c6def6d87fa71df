"""Conform input values to a table's schema by casting to its types and trimming to its column widths."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame

from dimkeep.functions.logic import struct
from dimkeep.functions.numbers import cast_value
from dimkeep.functions.text import trim_to_width, concat_matching_names
from dimkeep.operators.grouping import with_sql_columns
from dimkeep.plans.spec import ColumnSpec, TableSpec


def stored_value_sql(column: ColumnSpec, source_type: str) -> str:
    """Return SQL for the column's value as the table would store it. A failed cast yields null."""
    cast_expr = cast_value(column.name, source_type, column.data_type)
    return cast_expr if column.width is None else trim_to_width(cast_expr, column.width)


def fit(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast and trim the columns of ``df`` that are in ``spec``, leaving other columns unchanged."""
    exprs = {
        name: stored_value_sql(spec.column(name), dtype)
        for name, dtype in df.dtypes
        if name in spec.types
    }
    return with_sql_columns(
        df, {name: expr for name, expr in exprs.items() if expr != name}
    )


def truncate_accepted_rows(
    df: DataFrame, spec: TableSpec, accepted_condition: str
) -> DataFrame:
    """Truncate strings to their column widths in rows matching the condition, leaving other rows unchanged.

    Accepted rows must be valid, so that truncation removes only trailing spaces.
    """
    widths = {name: width for name, width in spec.widths.items() if name in df.columns}
    truncate_exprs = {
        name: f"IF(_accepted, substring({name}, 1, {width}), {name})"
        for name, width in widths.items()
    }
    return with_sql_columns(
        df.selectExpr("*", f"{accepted_condition} AS _accepted"), truncate_exprs
    ).drop("_accepted")


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to ``types``. Values that fail to cast become null, and ``failed`` lists their columns."""
    cast_exprs = {
        name: cast_value(name, dtype, types.get(name, dtype))
        for name, dtype in df.dtypes
    }
    failed_expr = concat_matching_names(
        {name: f"{name} IS NOT NULL AND _new_{name} IS NULL" for name in types}
    )
    cast_df = df.selectExpr(
        "*", *(f"{expr} AS _new_{name}" for name, expr in cast_exprs.items())
    )
    return cast_df.selectExpr(
        *(f"_new_{name} AS {name}" for name in cast_exprs), f"{failed_expr} AS failed"
    )


def normalize_column_case(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rename columns to match the casing in the table spec."""
    canonical_names = {name.lower(): name for name in spec.column_names}
    names = [canonical_names.get(name.lower(), name) for name in df.columns]
    return df if names == df.columns else df.toDF(*names)


def with_missing_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add any table columns missing from ``df`` as typed nulls."""
    null_exprs = [
        f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in spec.types.items()
        if name not in df.columns
    ]
    return df.selectExpr("*", *null_exprs) if null_exprs else df


def evaluate_on_stored_values(
    df: DataFrame, spec: TableSpec, expressions: Mapping[str, str]
) -> DataFrame:
    """Add columns computed from the cast and trimmed values, preserving the original input values."""
    tokens = set(re.findall(r"\w+", " ".join(expressions.values()).lower()))
    referenced_cols = [
        name for name in df.columns if name.lower() in tokens and name in spec.types
    ]
    if not referenced_cols:
        return with_sql_columns(df, expressions)
    conformed_df = fit(
        df.selectExpr("*", f"{struct(referenced_cols)} AS _delivered"),
        spec.only(*referenced_cols),
    )
    restore_exprs = {name: f"_delivered.{name}" for name in referenced_cols}
    return with_sql_columns(conformed_df, {**restore_exprs, **expressions}).drop(
        "_delivered"
    )
