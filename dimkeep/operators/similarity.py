"""An exact edit-distance self-join that avoids all-pairs comparison within a block.

Two strings are compared only if they share a signature, which strings within the threshold always do:

* **Segments** (Pass-Join; Li, Deng, Wang and Feng, VLDB 2011). At least one of a string's k + 1
  segments is unchanged after k edits. This generates few signatures and suits normal-sized blocks.
* **Deletions** (FastSS; Bocek, Hunt and Stiller, 2007). Strings within k edits become equal when at
  most k characters are deleted from each. This generates many signatures, but only near neighbours
  share one, so the cost stays close to linear even for a hot block of common first names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dimkeep.functions.logic import explode_records
from dimkeep.operators.grouping import aggregate
from dimkeep.operators.skew import lookup_join
from dimkeep.sources.scratch import materialize

HOT_BLOCK_THRESHOLD = 1000
# The number of deletion variants grows quadratically with length, so longer strings use segments.
MAX_DELETION_TEXT_LENGTH = 128


def find_similar_texts(
    texts_df: DataFrame,
    blocking_keys: Sequence[str],
    max_edits: int,
    hot_block_threshold: int = HOT_BLOCK_THRESHOLD,
) -> DataFrame:
    """Find all pairs of distinct strings in the same block that are at most ``max_edits`` apart.

    ``texts_df`` must be non-null and unique on ``blocking_keys`` plus ``text``. The result has the
    blocking keys, ``left_text`` < ``right_text`` and their Levenshtein ``distance`` in code points.
    """
    texts_df = texts_df.select(*blocking_keys, "text")
    hot_blocks_df = aggregate(texts_df, blocking_keys, _n_texts="count(*)").filter(
        f"_n_texts > {hot_block_threshold}"
    )
    if hot_blocks_df.isEmpty():
        candidates_df = _find_segment_candidates(texts_df, blocking_keys, max_edits)
    else:
        flagged_df = lookup_join(
            texts_df, materialize(hot_blocks_df, "crowded-blocks"), blocking_keys
        )
        segment_input_df = flagged_df.filter(
            f"_n_texts IS NULL OR length(text) > {MAX_DELETION_TEXT_LENGTH - max_edits}"
        )
        deletion_input_df = flagged_df.filter(
            f"_n_texts IS NOT NULL AND length(text) <= {MAX_DELETION_TEXT_LENGTH}"
        )
        candidates_df = _find_segment_candidates(
            segment_input_df, blocking_keys, max_edits
        ).union(_find_deletion_candidates(deletion_input_df, blocking_keys, max_edits))
    distances_df = candidates_df.selectExpr(
        *blocking_keys,
        "least(text, other) AS left_text",
        "greatest(text, other) AS right_text",
        f"levenshtein(text, other, {max_edits}) AS distance",
    )
    return distances_df.filter("distance > 0").distinct()


def _find_segment_candidates(
    texts_df: DataFrame, blocking_keys: Sequence[str], k: int
) -> DataFrame:
    """Pair each string with strings at least as long that contain one of its segments at a nearby offset."""

    def build_signatures(segment_specs: list[tuple[int, int, int]]) -> DataFrame:
        exploded_df = texts_df.selectExpr(
            *blocking_keys,
            "text",
            explode_records(
                dict(zip(("gap", "part", "shift"), spec)) for spec in segment_specs
            ),
        ).selectExpr("*", "length(text) - gap AS span")
        start = f"part * span DIV {k + 1}"
        end = f"(part + 1) * span DIV {k + 1}"
        segment_expr = f"substring(text, {start} + shift + 1, {end} - {start})"
        return exploded_df.selectExpr(
            *blocking_keys, "text", f"xxhash64(span, part, {segment_expr}) AS signature"
        )

    # At least one unchanged segment has at most ``part`` edits before it and ``k - part`` edits after it.
    probe_specs = [
        (gap, part, shift)
        for gap in range(k + 1)
        for part in range(k + 1)
        for shift in range(-part, part + 1)
        if abs(gap - shift) <= k - part
    ]
    index_specs = [(0, part, 0) for part in range(k + 1)]
    # Size estimates ignore the signature fan-out, so force a sort-merge join to prevent a broadcast.
    probes_df = (
        build_signatures(probe_specs).withColumnRenamed("text", "other").hint("merge")
    )
    pairs_df = build_signatures(index_specs).join(
        probes_df, ["signature", *blocking_keys]
    )
    return pairs_df.filter("(length(text), text) < (length(other), other)").select(
        *blocking_keys, "text", "other"
    )


def _find_deletion_candidates(
    texts_df: DataFrame, blocking_keys: Sequence[str], k: int
) -> DataFrame:
    """Pair strings that share a variant after up to ``k`` deletions.

    Variants are numerous, so each is joined as two hashes and the strings are joined back only for matches.
    """
    blocking_keys_sql = ", ".join(blocking_keys)
    keyed_df = texts_df.selectExpr(
        *blocking_keys, "text", f"xxhash64({blocking_keys_sql}, text) AS id"
    )
    n_partitions = int(texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    variants_df = keyed_df.repartition(n_partitions, "id").selectExpr(
        "id", f"xxhash64({blocking_keys_sql}) AS place", "text AS rest", "1 AS at"
    )
    for _ in range(k):
        # Deletion positions never decrease, and the position past the end is a no-op. Within a run of
        # identical characters, only the first needs to be deleted.
        variants_df = (
            variants_df.selectExpr(
                "*", "explode(sequence(at, length(rest) + 1)) AS cut"
            )
            .filter(
                "cut = at OR substring(rest, cut, 1) != substring(rest, cut - 1, 1)"
            )
            .selectExpr("id", "place", "overlay(rest, '', cut, 1) AS rest", "cut AS at")
        )
    signatures_df = variants_df.selectExpr(
        "xxhash64(place, rest) AS signature", "id"
    ).hint("merge")
    matches_df = signatures_df.join(
        signatures_df.toDF("signature", "other_id"), "signature"
    ).filter("id < other_id")
    return (
        matches_df.select("id", "other_id")
        .distinct()
        .join(keyed_df, "id")
        .join(
            keyed_df.toDF(*blocking_keys, "other", "other_id"),
            [*blocking_keys, "other_id"],
        )
        .select(*blocking_keys, "text", "other")
    )
