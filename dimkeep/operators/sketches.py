"""Approximate aggregates using mergeable sketches: rows are scanned once and only sketches are shuffled."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from dimkeep.functions.logic import explode_records
from dimkeep.functions.text import literal
from dimkeep.operators.grouping import aggregate, join_null_safe
from dimkeep.operators.ordering import with_running_total

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# The error in a frequent value's count is at most about 0.02% of the row count.
MAX_TRACKED_VALUES = 10_000

# A group's reducer merges one sketch from every task, so very large tables are read by fewer, longer tasks.
_MAX_SKETCHING_TASKS = 10_000
_DOUBLE_PRECISION_DIGITS = 15


def estimate_distinct_counts(
    df: DataFrame, group_column: str, columns: Sequence[str]
) -> DataFrame:
    """Return the exact non-null count ``n_values`` and ``approx_distinct`` per ``column_name``.

    Each column gets a row per value of ``group_column``, plus a grand total row with ``is_total`` true.
    """
    sketch_exprs, merge_exprs, records = {}, {}, []
    for name in columns:
        # Hash first so the sketch accepts any type and counts empty strings, which it would otherwise skip.
        hash_expr = f"IF({name} IS NULL, NULL, xxhash64({name}))"
        sketch_exprs[f"n_{name}"] = f"count({name})"
        sketch_exprs[f"hll_{name}"] = (
            f"hll_sketch_agg({hash_expr}, {DISTINCT_SKETCH_BITS})"
        )
        merge_exprs[f"n_{name}"] = f"coalesce(sum(n_{name}), 0)"
        merge_exprs[f"hll_{name}"] = f"hll_union_agg(hll_{name})"
        records.append(
            {
                "column_name": literal(name),
                "n_values": f"n_{name}",
                "approx_distinct": f"least(hll_sketch_estimate(hll_{name}), n_{name})",
            }
        )
    sketches_df = aggregate(
        df.coalesce(_MAX_SKETCHING_TASKS), [group_column], **sketch_exprs
    )
    total_df = aggregate(sketches_df, [], **merge_exprs)
    return sketches_df.selectExpr(
        "false AS is_total", group_column, explode_records(records)
    ).union(total_df.selectExpr("true", "NULL", explode_records(records)))


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Per ``column_name``, find each non-null ``value`` with ``approx_rows`` >= ``min_support`` * row count."""
    records = (
        {"column_name": literal(name), "value": f"CAST({name} AS string)"}
        for name in columns
    )
    values_df = (
        df.coalesce(_MAX_SKETCHING_TASKS)
        .selectExpr(explode_records(records))
        .filter("value IS NOT NULL")
    )
    # At most 1 / min_support values can meet the threshold; keep twice as many to allow for overestimates.
    top_k_df = aggregate(
        values_df,
        ["column_name"],
        top=f"approx_top_k(value, {math.ceil(2 / min_support)}, {MAX_TRACKED_VALUES})",
    )
    return (
        top_k_df.selectExpr("column_name", "inline(top)")
        .filter(f"count >= {math.ceil(min_support * df.count())}")
        .selectExpr("column_name", "item AS value", "count AS approx_rows")
    )


def compute_quantiles(
    df: DataFrame, group_column: str, column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return ``n_rows`` and a ``quantile`` that occurs in the decimal column, per group and ``percent``.

    The sketch uses doubles, so groups with amounts that exceed double precision use exact quantiles.
    """
    amounts_df = df.filter(f"{column} IS NOT NULL").selectExpr(
        group_column, f"{column} AS amount"
    )
    precision_limit = 10 ** (
        _DOUBLE_PRECISION_DIGITS - df.schema[column].dataType.scale
    )
    high_precision_groups_df = amounts_df.filter(
        f"amount >= {precision_limit} OR amount <= -{precision_limit}"
    ).select(group_column)
    if high_precision_groups_df.isEmpty():
        return _approx_quantiles(amounts_df, group_column, percentiles)
    approx_input_df, exact_input_df = (
        join_null_safe(
            amounts_df, high_precision_groups_df.distinct(), [group_column], how
        )
        for how in ("left_anti", "left_semi")
    )
    return _approx_quantiles(approx_input_df, group_column, percentiles).union(
        _exact_quantiles(exact_input_df, group_column, percentiles)
    )


def _approx_quantiles(
    amounts_df: DataFrame, group_column: str, percentiles: Sequence[int]
) -> DataFrame:
    probabilities_sql = ", ".join(str(percentile / 100) for percentile in percentiles)
    quantiles_df = aggregate(
        amounts_df.coalesce(_MAX_SKETCHING_TASKS),
        [group_column],
        n_rows="count(*)",
        cuts=f"percentile_approx(amount, array({probabilities_sql}), {QUANTILE_ACCURACY})",
    )
    records = (
        {"percent": percentile, "quantile": f"cuts[{index}]"}
        for index, percentile in enumerate(percentiles)
    )
    return quantiles_df.selectExpr(group_column, "n_rows", explode_records(records))


def _exact_quantiles(
    amounts_df: DataFrame, group_column: str, percentiles: Sequence[int]
) -> DataFrame:
    histogram_df = aggregate(amounts_df, [group_column, "amount"], n="count(*)")
    cumulative_df = with_running_total(
        histogram_df, "up_to", "n", order_by=["amount"], within=[group_column]
    )
    group_sizes_df = aggregate(amounts_df, [group_column], n_rows="count(*)")
    return (
        join_null_safe(cumulative_df, group_sizes_df, [group_column], "inner")
        .selectExpr(
            "*", explode_records({"percent": percentile} for percentile in percentiles)
        )
        .filter(
            "100 * (up_to - n) < percent * n_rows AND percent * n_rows <= 100 * up_to"
        )
        .selectExpr(group_column, "n_rows", "percent", "amount AS quantile")
    )
