"""Skew-aware joins that stay balanced when one key holds a large share of the rows.

A right side that is estimated to be small is broadcast to avoid shuffling the left. Hot keys are
salted. (Spark's adaptive skew handling does not split a join with an aggregate on one side, the
right side of a left join, or a key with few rows but a high fan-out.) Salting only affects how
work is distributed: the result is the same as that of a regular join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from dimkeep.functions.logic import any_null
from dimkeep.operators.grouping import aggregate
from dimkeep.settings import BROADCAST_BYTES, HOT_KEY_ROWS
from dimkeep.sources.small import create_small_dataframe

# Keys outside the top thousand hold under 0.1% of the rows each, and are joined without salting.
MAX_HOT_KEYS = 1000
_SAMPLED_ROWS_PER_SALT = 50
_SALTS_PER_PARTITION = 4
# Salt grid cells are hash-partitioned, so it takes many per partition to balance the tasks.
_CELLS_PER_PARTITION = 32

SaltCounts = dict[tuple, int]
# Maps each hot key to its (left, right) salt counts.
SaltGrids = dict[tuple, tuple[int, int]]


def find_hot_keys(
    df: DataFrame, key_columns: Sequence[str], row_weight: int = 1
) -> SaltCounts:
    """Sample for keys with too many rows for one task and return the salt count for each."""
    rows_per_salt = math.ceil(HOT_KEY_ROWS.read(df.sparkSession) / row_weight)
    samples_per_salt = min(rows_per_salt, _SAMPLED_ROWS_PER_SALT)
    max_salts = _SALTS_PER_PARTITION * _get_shuffle_partitions(df)
    hot_keys = (
        df.selectExpr(*key_columns)
        .sample(samples_per_salt / rows_per_salt, seed=0)
        .groupBy(*key_columns)
        .agg(expr("count(*) AS n_sampled"))
        .filter(f"n_sampled > {samples_per_salt}")
        .orderBy(desc("n_sampled"))
        .take(MAX_HOT_KEYS)
    )
    return {
        tuple(row[:-1]): min(math.ceil(row[-1] / samples_per_salt), max_salts)
        for row in hot_keys
    }


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left equi-join in which either side, or both, may be skewed.

    A key's cost is its exact left row count times its right row count. ``skew_of`` is used for skew
    detection: it contains at least the keys of ``left`` but is cheaper to scan.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"cannot spread both sides of a join of type {how}")
    right = right.filter(f"NOT {any_null(on)}")
    can_broadcast = fits_broadcast(right)
    grids = _plan_salt_grids(
        left if skew_of is None else skew_of, right, on, can_broadcast
    )
    if not grids:
        return left.join(broadcast(right) if can_broadcast else right, list(on), how)
    if not can_broadcast:
        return _join_on_salt_grids(left, right, on, how, grids, multiplies=True)
    grid_df = broadcast(_build_salt_grid_df(left, on, grids))
    salted_df = _join_on_salt_grids(
        left.join(grid_df, _hot_key_condition(on), "left_semi"),
        right,
        on,
        how,
        grids,
        multiplies=True,
    )
    return (
        left.join(grid_df, _hot_key_condition(on), "left_anti")
        .join(broadcast(right), list(on), how)
        .unionByName(salted_df)
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    skew_of: DataFrame | None = None,
    row_weight: int = 1,
) -> DataFrame:
    """Perform a left, inner, semi or anti join to a lookup table of any size with few rows per key.

    ``skew_of`` has roughly the same keys as ``df`` but is cheaper to scan, such as its raw source. For
    large lookup values, ``row_weight`` gives the cost of a joined row relative to a typical row.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(on), how)
    salt_counts = (
        {}
        if df.isStreaming
        else find_hot_keys(df if skew_of is None else skew_of, on, row_weight)
    )
    if not salt_counts:
        return df.join(lookup_df, list(on), how)
    return _join_on_salt_grids(
        df,
        lookup_df,
        on,
        how,
        {key: (n_salts, 1) for key, n_salts in salt_counts.items()},
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's file-based size estimate is within ``BROADCAST_BYTES``. Runs no job."""
    n_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(n_bytes)) <= BROADCAST_BYTES.read(df.sparkSession)


def is_auto_broadcast(df: DataFrame) -> bool:
    """Return whether Spark would auto-broadcast ``df`` as the right side of a join, by its own threshold."""
    n_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(n_bytes)) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _plan_salt_grids(
    left: DataFrame, right: DataFrame, on: Sequence[str], can_broadcast: bool
) -> SaltGrids:
    """Plan a salt grid of roughly square cells for each key whose join output is too large for one task."""
    if can_broadcast:
        # A broadcast join is as balanced as its left side, except for keys that fan out.
        duplicate_keys_df = aggregate(
            right.coalesce(1), on, _n_right="count(*)"
        ).filter("_n_right > 1")
        fan_out_df = left.select(*on).join(broadcast(duplicate_keys_df), list(on))
        counts_df = aggregate(
            fan_out_df, on, _n_left="count(*)", _n_right="max(_n_right)"
        )
    else:
        keys_df = left.selectExpr(*on, "true AS _is_left").union(
            right.selectExpr(*on, "false")
        )
        counts_df = aggregate(
            keys_df,
            on,
            _n_left="greatest(count_if(_is_left), 1)",
            _n_right="greatest(count_if(NOT _is_left), 1)",
        )
    rows_per_cell = HOT_KEY_ROWS.read(left.sparkSession)
    cost = expr("double(_n_left) * _n_right")
    max_cells = _CELLS_PER_PARTITION * _get_shuffle_partitions(left)
    grids = {}
    for *key, n_left, n_right in (
        counts_df.filter(cost > rows_per_cell).orderBy(cost.desc()).take(MAX_HOT_KEYS)
    ):
        n_cells = min(math.ceil(n_left * n_right / rows_per_cell), max_cells)
        n_right_salts = max(
            min(round(math.sqrt(n_cells * n_right / n_left)), n_right, n_cells), 1
        )
        grids[tuple(key)] = math.ceil(n_cells / n_right_salts), n_right_salts
    return grids


def _join_on_salt_grids(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    grids: SaltGrids,
    multiplies: bool = False,
) -> DataFrame:
    """Join on key and salts: each row gets one salt for its side and is replicated across the other's."""
    grid_df = _build_salt_grid_df(left, on, grids)
    join_keys = [*on, "_left_lane", "_right_lane"]
    sides = [
        _salt_and_replicate(
            left, grid_df, on, own="left", other="right", in_turn=multiplies
        ),
        _salt_and_replicate(
            right, grid_df, on, own="right", other="left", in_turn=multiplies
        ),
    ]
    if multiplies:
        # Small inputs can produce a huge result, so stop Spark from broadcasting them or coalescing partitions.
        sides = [
            side.repartition(_get_shuffle_partitions(left), *join_keys).hint("merge")
            for side in sides
        ]
    joined_df = sides[0].join(sides[1], join_keys, how)
    if multiplies:
        # A key with several right salts is known to match, so drop unmatched rows caused by empty salt buckets.
        joined_df = joined_df.filter("_right_copies IS NOT NULL OR _left_copies = 1")
    return joined_df.drop("_left_lane", "_right_lane", "_left_copies", "_right_copies")


def _salt_and_replicate(
    df: DataFrame,
    grid_df: DataFrame,
    on: Sequence[str],
    own: str,
    other: str,
    in_turn: bool,
) -> DataFrame:
    # Unlike rand(), these salts are deterministic when a retried task reads its rows in a different order.
    # Hashing separates exact duplicates only across partitions; round-robin over sorted rows spreads them all.
    if in_turn:
        row_index = expr("monotonically_increasing_id() + hash(spark_partition_id())")
        indexed_df = df.sortWithinPartitions(*on, *df.columns).withColumn(
            "_turn", row_index
        )
    else:
        indexed_df = df.selectExpr(
            "*", f"hash(spark_partition_id(), {', '.join(df.columns)}) AS _turn"
        )
    return indexed_df.join(
        broadcast(grid_df), _hot_key_condition(on), "left"
    ).selectExpr(
        *df.columns,
        f"IF(_n_{own} > 1, CAST(pmod(_turn, _n_{own}) AS int), 0) AS _{own}_lane",
        f"explode(sequence(0, coalesce(_n_{other}, 1) - 1)) AS _{other}_lane",
        f"coalesce(_n_{other}, 1) AS _{own}_copies",
    )


def _build_salt_grid_df(
    df: DataFrame, on: Sequence[str], grids: SaltGrids
) -> DataFrame:
    types = dict(df.dtypes)
    columns = [
        *(f"_hot_{name} {types[name]}" for name in on),
        "_n_left int, _n_right int",
    ]
    return create_small_dataframe(
        df.sparkSession,
        [(*key, *grid) for key, grid in grids.items()],
        ", ".join(columns),
    )


def _hot_key_condition(on: Sequence[str]) -> Column:
    return expr(" AND ".join(f"{name} <=> _hot_{name}" for name in on))


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
