"""Row numbers and running totals, computed without moving a whole group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dimkeep.operators.grouping import aggregate, join_null_safe
from dimkeep.sources.scratch import materialize


def with_running_total(
    df: DataFrame,
    name: str,
    value_expr: str,
    order_by: Sequence[str],
    within: Sequence[str],
) -> DataFrame:
    """Add the cumulative sum of ``value_expr`` per ``within`` group, in ascending order with nulls first.

    Rows must be unique on ``within`` and ``order_by`` combined. They are range-partitioned, and each
    partition is summed independently, then offset by the group's total in the preceding partitions.
    """
    partitioned_df = df.repartitionByRange(*within, *order_by)
    # Range boundaries are sampled, so materialize the partitions before reading them twice.
    partitioned_df = materialize(
        partitioned_df.selectExpr("*", "spark_partition_id() AS _range"), "ranges"
    )
    group_sql = ", ".join(within)
    offset_keys = [*within, "_range"]
    order_sql = ", ".join(order_by)
    offsets_df = aggregate(
        partitioned_df, offset_keys, _weight=f"sum({value_expr})"
    ).selectExpr(
        *offset_keys,
        f"sum(_weight) OVER (PARTITION BY {group_sql} ORDER BY _range) - _weight AS _start",
    )
    total_expr = f"_start + sum({value_expr}) OVER (PARTITION BY {group_sql}, _range ORDER BY {order_sql})"
    return join_null_safe(partitioned_df, offsets_df, offset_keys, "inner").selectExpr(
        *df.columns, f"{total_expr} AS {name}"
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[str], within: Sequence[str]
) -> DataFrame:
    """Add ``position``, a consecutive 1-based row number within each group."""
    return with_running_total(df, "position", "1", order_by, within)
