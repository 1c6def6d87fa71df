"""Operators for finding duplicate keys and orphaned foreign keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from dimkeep.functions.logic import any_null
from dimkeep.operators.grouping import aggregate
from dimkeep.operators.skew import lookup_join
from dimkeep.plans.spec import ForeignKey


def find_key_conflicts(
    df: DataFrame, key_cols: Sequence[str], stored_df: DataFrame | None = None
) -> DataFrame:
    """Find the non-null keys that would be duplicates after appending ``df`` to ``stored_df``.

    Returns the key columns with ``n_new``, ``n_stored`` and their sum ``n_rows``. Only keys are
    shuffled, and they are partially aggregated first, so a hot key costs one row per task.
    """
    keys = df.selectExpr(*key_cols, "true AS is_new")
    if stored_df is not None:
        keys = keys.unionByName(stored_df.selectExpr(*key_cols, "false AS is_new"))
    counts = aggregate(
        keys.filter(f"NOT {any_null(key_cols)}"),
        key_cols,
        n_new="count_if(is_new)",
        n_rows="count(*)",
    )
    return counts.filter("n_rows > 1").selectExpr(
        *key_cols, "n_new", "n_rows - n_new AS n_stored", "n_rows"
    )


def find_orphans(
    child_df: DataFrame, parent_df: DataFrame, fk: ForeignKey
) -> DataFrame:
    """Return the child rows whose non-null foreign key has no match in the parent."""
    parent_keys = parent_df.selectExpr(f"{fk.parent_column} AS {fk.column}")
    return lookup_join(
        child_df.filter(f"{fk.column} IS NOT NULL"),
        parent_keys,
        [fk.column],
        "left_anti",
    )


def exclude_written_messages(
    df: DataFrame, id_col: str, *written_dfs: DataFrame
) -> DataFrame:
    """Drop rows whose message ID already appears in any of ``written_dfs``."""
    return df.join(
        reduce(
            DataFrame.union, (written_df.select(id_col) for written_df in written_dfs)
        ),
        id_col,
        "left_anti",
    )
