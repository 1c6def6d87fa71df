"""Column-level reports for individual types of violation.

Each report filters before exploding, so valid rows are dropped at the scan and an empty result
means that the data passes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from dimkeep.functions.logic import any_of, explode_records, struct
from dimkeep.functions.text import literal, required_width, exceeds_width
from dimkeep.operators.fitting import fit
from dimkeep.plans.spec import Check, TableSpec


def find_missing_values(
    df: DataFrame, required: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Return one row per null in a required column, with the ``keep`` columns and ``column_name``."""
    violation_exprs = [
        {"_hit": f"{name} IS NULL", "column_name": literal(name)} for name in required
    ]
    return _explode_violations(df, violation_exprs, keep)


def find_overlong_values(
    df: DataFrame, widths: Mapping[str, int], keep: Sequence[str]
) -> DataFrame:
    """Return one row per string that is too long, with ``column_name``, ``width`` and ``actual_length``."""
    violation_exprs = [
        {
            "_hit": exceeds_width(name, width),
            "column_name": literal(name),
            "width": width,
            "actual_length": required_width(name),
        }
        for name, width in widths.items()
    ]
    return _explode_violations(df, violation_exprs, keep)


def find_failed_checks(
    df: DataFrame,
    spec: TableSpec,
    checks: Sequence[Check],
    as_of: date,
    keep: Sequence[str],
) -> DataFrame:
    """Return one row per failed check, with ``rule_name`` and the original input ``value``.

    All checked columns must have the same type.
    """
    conformed_df = fit(df.selectExpr("*", f"{struct(df.columns)} AS _delivered"), spec)
    violation_exprs = [
        {
            "_hit": f"NOT ({check.holds(as_of)})",
            "rule_name": literal(check.name),
            "value": f"_delivered.{check.column}",
        }
        for check in checks
    ]
    return _explode_violations(
        conformed_df, violation_exprs, [f"_delivered.{name} AS {name}" for name in keep]
    )


def _explode_violations(
    df: DataFrame, violation_exprs: Sequence[Mapping[str, object]], keep: Sequence[str]
) -> DataFrame:
    invalid_df = df.filter(any_of(violation["_hit"] for violation in violation_exprs))
    return (
        invalid_df.selectExpr(*keep, explode_records(violation_exprs))
        .filter("_hit")
        .drop("_hit")
    )
