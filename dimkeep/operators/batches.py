"""Evaluate a sequence of atomic batch inserts together instead of running one job per batch.

Row validation, duplicate key checks and checks against stored keys are independent for each batch.
Insert order matters only for the few valid batches that share a key.
"""

from __future__ import annotations

from functools import reduce
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, Row

from dimkeep.operators.grouping import aggregate
from dimkeep.operators.skew import lookup_join
from dimkeep.operators.validation import Validator
from dimkeep.settings import IN_MEMORY_ROWS
from dimkeep.sources.scratch import materialize
from dimkeep.sources.small import create_small_dataframe

_MAX_COLLECTED_CLAIMANTS = 1000


def batch_outcomes(
    df: DataFrame, batch_col: str, validator: Validator, stored: DataFrame
) -> DataFrame:
    """Return ``n_rows``, ``n_invalid`` and ``outcome`` per batch, as if inserted in ascending order.

    The outcome is the first match among invalid_rows, repeated_key (duplicate within the batch),
    stored_key, loaded_key (inserted by an earlier accepted batch) and accepted. A rejected batch
    reserves no keys. The primary key must be a single required column.
    """
    (key_col,) = validator.spec.primary_key.columns
    validated_df = validator.judge(df).selectExpr(
        f"{batch_col} AS claimant", f"{key_col} AS key", "broken != '' AS invalid"
    )
    key_counts = aggregate(
        validated_df, ["claimant", "key"], n="count(*)", n_bad="count_if(invalid)"
    )
    stored_keys = stored.selectExpr(f"{key_col} AS key", "true AS is_stored")
    batch_stats = aggregate(
        key_counts.join(stored_keys, "key", "left"),
        ["claimant"],
        n_rows="sum(n)",
        n_invalid="sum(n_bad)",
        fault="""CASE WHEN sum(n_bad) > 0 THEN 'invalid_rows'
                      WHEN max(n) > 1 THEN 'repeated_key'
                      WHEN bool_or(is_stored) THEN 'stored_key' END""",
    )
    batch_stats = materialize(batch_stats, "screened-batches")

    claims = df.selectExpr(f"{batch_col} AS claimant", f"{key_col} AS key")
    claims = lookup_join(
        claims, batch_stats.filter("fault IS NULL"), ["claimant"], "left_semi"
    )
    rejected_df = _find_rejected_claimants(_find_conflicting_claims(claims)).selectExpr(
        "claimant", "'loaded_key' AS loss"
    )
    return batch_stats.join(rejected_df, "claimant", "left").selectExpr(
        f"claimant AS {batch_col}",
        "n_rows",
        "n_invalid",
        "coalesce(fault, loss, 'accepted') AS outcome",
    )


def find_blocked_claimants(claims: DataFrame) -> DataFrame:
    """Given (``claimant``, ``key``) rows, return the claimants that share a key with a lower claimant ID."""
    first_claimants = aggregate(claims, ["key"], first="min(claimant)")
    return (
        lookup_join(claims, first_claimants, ["key"])
        .filter("claimant > first")
        .select("claimant")
        .distinct()
    )


def _find_conflicting_claims(claims: DataFrame) -> DataFrame:
    """Return the claims on shared keys, keeping one representative key per distinct set of claimants."""
    shared_keys = aggregate(claims, ["key"], n_claims="count(*)").filter("n_claims > 1")
    conflicts = lookup_join(claims, shared_keys, ["key"], "inner")
    # For hot keys, keep one row per claim instead of collecting all claimants into one array.
    is_hot = f"n_claims > {_MAX_COLLECTED_CLAIMANTS}"
    claimant_sets = aggregate(
        conflicts,
        [
            "key",
            f"IF({is_hot}, key, NULL) AS popular_key",
            f"IF({is_hot}, claimant, NULL) AS single",
        ],
        claimants="sort_array(collect_list(claimant))",
    )
    distinct_sets = aggregate(
        claimant_sets, ["popular_key", "claimants"], key="min(key)"
    )
    return distinct_sets.selectExpr("explode(claimants) AS claimant", "key")


def _find_rejected_claimants(claims: DataFrame) -> DataFrame:
    """Return the claimants that need an already reserved key when processed in ascending order.

    Each iteration resolves a bounded number of the earliest claims on the driver, which handles a
    long dependency chain quickly. If claims remain, it resolves all unblocked claimants in one
    distributed step, which handles any number of short chains.
    """
    spark = claims.sparkSession
    schema = claims.select("claimant").schema
    max_rows = IN_MEMORY_ROWS.read(spark)
    rejected_dfs = []
    while True:
        earliest_claims = claims.orderBy("claimant").take(max_rows + 1)
        rejected_dfs.append(
            create_small_dataframe(spark, _resolve_claims(earliest_claims), schema)
        )
        if len(earliest_claims) <= max_rows:
            return reduce(DataFrame.union, rejected_dfs)
        claims = materialize(
            claims.join(rejected_dfs[-1], "claimant", "left_anti"), "open-claims"
        )
        blocked_claimants = find_blocked_claimants(claims)
        accepted_claims = claims.join(blocked_claimants, "claimant", "left_anti")
        pending_claims = claims.join(blocked_claimants, "claimant", "left_semi")
        rejected_claims = lookup_join(
            pending_claims,
            accepted_claims.select("key"),
            ["key"],
            "left_semi",
            skew_of=claims,
        )
        rejected_dfs.append(
            materialize(rejected_claims.select("claimant").distinct(), "beaten")
        )
        claims = pending_claims.join(rejected_dfs[-1], "claimant", "left_anti")


def _resolve_claims(claims: list[Row]) -> list[tuple]:
    reserved_keys, rejected = set(), []
    for claimant, group in groupby(claims, itemgetter(0)):
        keys = {key for _, key in group}
        if reserved_keys.isdisjoint(keys):
            reserved_keys |= keys
        else:
            rejected.append((claimant,))
    return rejected
