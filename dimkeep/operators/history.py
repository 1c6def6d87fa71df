"""Build type 2 slowly changing dimension (SCD2) versions with validity periods from timestamped snapshots."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from dimkeep.functions.logic import struct
from dimkeep.operators.grouping import aggregate
from dimkeep.operators.skew import find_hot_keys


def build_scd2_versions(
    snapshots: DataFrame,
    key: str,
    time: str,
    tiebreak: str,
    values: Sequence[str],
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Collapse consecutive identical snapshots into one row with ``version``, ``valid_from`` and ``valid_to``.

    Snapshots with the same key and time are deduplicated by keeping the greatest ``tiebreak``.
    Hot keys are split into time slices that are windowed separately, then combined using one
    summary row per slice. Every other key has a single slice. ``skew_of`` should have roughly the
    same keys and times as the snapshots but be cheaper to scan.
    """
    skew_df = snapshots if skew_of is None else skew_of
    slices_per_hot_key = find_hot_keys(skew_df.filter(f"{key} IS NOT NULL"), [key])
    is_hot = (
        col(key).isin([value for (value,) in slices_per_hot_key])
        if slices_per_hot_key
        else lit(False)
    )

    states = aggregate(
        snapshots, [key, time], _state=f"max_by({struct(values)}, {tiebreak})"
    )
    sliced_df = _with_time_slices(
        states,
        skew_df,
        is_hot,
        time,
        n_slices=max(slices_per_hot_key.values(), default=1),
    )
    slice_window = f"OVER (PARTITION BY {key}, _slice ORDER BY {time})"
    # ``_changed`` is null for the first row of a slice, which must be compared with the previous slice.
    flagged_df = sliced_df.selectExpr(
        "*", f"_state != lag(_state) {slice_window} AS _changed"
    )

    slice_boundaries = _compute_slice_boundaries(flagged_df.filter(is_hot), key, time)
    version_starts = flagged_df.join(slice_boundaries, [key, "_slice"], "left").filter(
        "coalesce(_changed, _opens, true)"
    )
    return version_starts.selectExpr(
        key,
        "_state.*",
        f"coalesce(_versions_before, 0L) + row_number() {slice_window} AS version",
        f"{time} AS valid_from",
        f"coalesce(lead({time}) {slice_window}, _next_start) AS valid_to",
    )


def _with_time_slices(
    states: DataFrame, skew_df: DataFrame, is_hot: Column, time: str, n_slices: int
) -> DataFrame:
    """Add a chronological ``_slice`` index. Boundaries are quantiles, so bursts of activity are also split."""
    if n_slices == 1:
        return states.selectExpr("*", "0 AS _slice")
    epoch_micros = expr(f"CAST(unix_micros({time}) AS double)")
    probabilities = [i / n_slices for i in range(1, n_slices)]
    hot_key_times = skew_df.filter(is_hot).select(epoch_micros.alias("_instant"))
    quantiles = sorted(
        set(hot_key_times.approxQuantile("_instant", probabilities, 0.25 / n_slices))
    )
    bucketizer = Bucketizer(
        splits=[-math.inf, *quantiles, math.inf],
        inputCol="_instant",
        outputCol="_slice",
    )
    timestamped_df = states.withColumn(
        "_instant", when(is_hot, epoch_micros).otherwise(0.0)
    )
    return bucketizer.transform(timestamped_df).selectExpr(
        *states.columns, "CAST(_slice AS int) AS _slice"
    )


def _compute_slice_boundaries(flagged_df: DataFrame, key: str, time: str) -> DataFrame:
    """Return whether each slice begins with a new version, its prior version count and the next start time."""
    slice_summaries = aggregate(
        flagged_df,
        [key, "_slice"],
        head=f"min_by(_state, {time})",
        tail=f"max_by(_state, {time})",
        head_time=f"min({time})",
        n_changes="count_if(_changed)",
        first_change=f"min({time}) FILTER (WHERE _changed)",
    )
    key_window = f"PARTITION BY {key} ORDER BY _slice"
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    flagged_slices = slice_summaries.selectExpr(
        "*", f"NOT (head <=> lag(tail) OVER ({key_window})) AS _opens"
    )
    return flagged_slices.selectExpr(
        key,
        "_slice",
        "_opens",
        f"sum(n_changes + CAST(_opens AS int)) OVER ({key_window} {preceding_frame}) AS _versions_before",
        f"min(IF(_opens, head_time, first_change)) OVER ({key_window} DESC {preceding_frame}) AS _next_start",
    )
