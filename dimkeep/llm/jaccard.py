"""Exact Jaccard self-join on word shingles using a token-group matrix (Li, Yu and Koudas, VLDB 2021).

A *token* is a shingle's 64-bit hash. Similar sets are partitioned into groups of bounded size, and each
group stores the union of its tokens. A set's overlap with that union is an upper bound on its overlap
with any member, so members are compared only against sets whose bound reaches the threshold.

1. Deduplicate the texts and count each token's corpus frequency. Tokens that occur once cannot
   match, so sets with too many of them are pruned.
2. Group the remaining sets by a MinHash of their frequent tokens and find matches within each group.
3. Store the matrix as (token, group) postings. Matching sets share one of their rarest tokens (prefix
   filtering; Xiao et al., WWW 2008), so only those postings are joined to find candidate group pairs.
4. Compare groups with one *hub* group per token first, which connects a near-duplicate cluster of any
   size with linear work. Then compare only the groups that are not yet connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, monotonically_increasing_id

from dimkeep.llm.arrays import (
    build_list_column,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_starts,
    is_run_start,
    unpack_list_column,
)
from dimkeep.llm.blocks import DistinctTexts, KeyCounts, GlobalCounts
from dimkeep.llm.components import label_components, find_component_roots
from dimkeep.llm.runtime import Columns, map_partitions, iter_text_slices
from dimkeep.llm.words import Words, hash_ngrams
from dimkeep.operators.grouping import aggregate
from dimkeep.operators.skew import lookup_join
from dimkeep.sources.scratch import materialize

_GROUP_TOKENS = 1 << 18
_GROUPS_PER_BATCH = 64

# Each pair row carries whole groups, so a few hundred pairs with the same hub are enough to fill a task.
_PAIR_ROW_WEIGHT = 100

_GROUP_FIELDS = (
    "members array<bigint>, sizes array<bigint>, tokens array<bigint>, holds binary"
)
_EDGES_FIELD = "links array<struct<a: bigint, b: bigint>>"
_POSTINGS_FIELD = (
    "cells array<struct<token: bigint, node: bigint, smallest: bigint, reach: bigint>>"
)


def find_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    group_size: int = 128,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its connected component's smallest id).

    Texts are split on ASCII whitespace, with A to Z lowercased. Each text is represented by its distinct
    shingles, or by a single shingle if it has fewer than ``shingle_words`` words. Two texts match if their
    Jaccard similarity is at least ``threshold``, in exact arithmetic. ``group_size`` affects only performance.

    A null, empty or whitespace-only text has no shingles and matches nothing, not even its duplicates.
    Texts are never truncated. Rows that share an id form one node, and each is returned. Rows with a
    null id are dropped. Other columns are ignored, and empty input gives no rows.
    """
    if not 0 < threshold <= 1 or shingle_words < 1 or group_size < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and the sizes at least 1"
        )
    bounds = _JaccardBounds(
        *Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
    )
    texts = DistinctTexts(documents.filter("doc_id IS NOT NULL"))
    token_sets = texts.blocks.join_counts(
        partial(_count_tokens, shingle_words=shingle_words),
        partial(_extract_shared_tokens, shingle_words=shingle_words, bounds=bounds),
        "digest binary, node bigint, n_shingles bigint, kin bigint, tokens array<bigint>, frequencies array<bigint>",
    )
    token_sets = materialize(token_sets, "sets")
    components = _compute_components(
        _build_groups(token_sets.filter("size(tokens) > 0"), bounds, group_size), bounds
    )

    text_components = token_sets.select("digest", "node", "n_shingles").join(
        components, "node", "left"
    )
    return lookup_join(texts.members, text_components, ["digest"], "inner").selectExpr(
        "doc_id",
        "n_shingles",
        "IF(n_shingles = 0, doc_id, coalesce(component, node)) AS component_id",
    )


@dataclass(frozen=True)
class _JaccardBounds:
    """Size and overlap bounds implied by a Jaccard threshold of ``above / below``."""

    above: int
    below: int

    def links(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        return self.below * overlap >= self.above * (size + other_size - overlap)

    def least_overlap(self, size: np.ndarray | int) -> np.ndarray | int:
        return -(-self.above * size // self.below)

    def largest_partner(self, overlap: np.ndarray, size: np.ndarray) -> np.ndarray:
        return (self.above + self.below) * overlap // self.above - size


@dataclass(frozen=True)
class _TokenSetGroup:
    """A group of sets. ``tokens`` is their sorted union, and row i of ``holds`` is the token bitmap of set i."""

    members: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    holds: np.ndarray

    @classmethod
    def from_struct(cls, group: pa.StructScalar) -> _TokenSetGroup:
        members, sizes, tokens = (
            group[name].values.to_numpy() for name in ("members", "sizes", "tokens")
        )
        bitmaps = np.frombuffer(group["holds"].as_buffer(), np.uint8)
        return cls(members, sizes, tokens, bitmaps.reshape(len(members), -1))

    def links_to(self, other: _TokenSetGroup, bounds: _JaccardBounds) -> np.ndarray:
        """Return a boolean matrix of matches with the sets in ``other``, pruning by the overlap upper bound."""
        _, self_idx, other_idx = np.intersect1d(
            self.tokens, other.tokens, assume_unique=True, return_indices=True
        )
        membership = np.zeros((len(self.members), len(other.tokens)), np.uint8)
        membership[:, other_idx] = np.unpackbits(self.holds, axis=1)[:, self_idx]
        return other.matches(np.packbits(membership, axis=1), self.sizes, bounds)

    def matches(
        self, query_bitmaps: np.ndarray, query_sizes: np.ndarray, bounds: _JaccardBounds
    ) -> np.ndarray:
        """Return a boolean matrix of matches for query sets encoded as bitmaps over this group's tokens."""
        max_overlaps = np.bitwise_count(query_bitmaps).sum(axis=1, dtype=np.int64)
        is_match = np.zeros((len(query_bitmaps), len(self.members)), bool)
        for query_idx in np.flatnonzero(
            bounds.links(
                max_overlaps, query_sizes, np.maximum(max_overlaps, self.sizes.min())
            )
        ):
            overlaps = np.bitwise_count(self.holds & query_bitmaps[query_idx]).sum(
                axis=1, dtype=np.int64
            )
            is_match[query_idx] = bounds.links(
                overlaps, query_sizes[query_idx], self.sizes
            )
        return is_match


def _build_token_sets(block: pa.Table, shingle_words: int) -> list[np.ndarray]:
    token_sets = []
    for batch in iter_text_slices(block):
        words = Words.between_spaces(batch["text"])
        hashes = words.hashes()
        n_words = np.diff(words.offsets)
        # Pad short texts to one full shingle with a sentinel word that occurs in no text.
        n_padding = np.where(n_words > 0, np.maximum(shingle_words - n_words, 0), 0)
        hashes = np.insert(hashes, np.repeat(words.offsets[1:], n_padding), 0)
        offsets = lengths_to_offsets(n_words + n_padding)
        tokens, shingle_starts = hash_ngrams(hashes, offsets, shingle_words)
        for doc_tokens in np.split(
            tokens, np.searchsorted(shingle_starts, offsets[1:-1])
        ):
            doc_tokens.sort()
            token_sets.append(doc_tokens[is_run_start(doc_tokens)])
    return token_sets


def _count_tokens(block: pa.Table, shingle_words: int) -> KeyCounts:
    return KeyCounts(
        *np.unique(
            np.concatenate(_build_token_sets(block, shingle_words)), return_counts=True
        )
    )


def _extract_shared_tokens(
    block: pa.Table, totals: GlobalCounts, shingle_words: int, bounds: _JaccardBounds
) -> Iterator[Columns]:
    """Yield each set's size and, unless it is pruned, its shared tokens (rarest first) and MinHash key (``kin``)."""
    token_sets = _build_token_sets(block, shingle_words)
    sizes = np.array([len(tokens) for tokens in token_sets])
    frequencies = totals.counts[
        np.unique(np.concatenate(token_sets), return_inverse=True)[1]
    ]
    minhashes = np.zeros(len(token_sets), np.uint64)
    shared_tokens = []
    prefix_counts = []
    for row, (tokens, counts) in enumerate(
        zip(token_sets, np.split(frequencies, lengths_to_offsets(sizes)[1:-1]))
    ):
        n_shared = np.count_nonzero(counts > 1)
        min_overlap = bounds.least_overlap(len(tokens))
        order = (
            np.argsort(counts, kind="stable")[-n_shared:]
            if n_shared >= min_overlap > 0
            else np.empty(0, int)
        )
        if len(order):
            minhashes[row] = mix64(tokens[order[-min_overlap:]]).min()
        shared_tokens.append(tokens[order])
        prefix_counts.append(counts[order[: n_shared - min_overlap + 1]])
    yield {
        "digest": block["digest"],
        "node": block["doc_id"],
        "n_shingles": sizes,
        "kin": mix64(minhashes).view(np.int64),
        "tokens": build_list_column(
            np.concatenate(shared_tokens),
            lengths_to_offsets([len(tokens) for tokens in shared_tokens]),
        ),
        "frequencies": build_list_column(
            np.concatenate(prefix_counts),
            lengths_to_offsets([len(counts) for counts in prefix_counts]),
        ),
    }


def _build_groups(
    token_sets: DataFrame, bounds: _JaccardBounds, group_size: int
) -> DataFrame:
    """Build groups with their internal edges and postings. Range partitioning splits even skewed MinHash keys."""

    def group_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            group_starts = _find_group_starts(batch, group_size)
            slices = [
                batch.slice(first, stop - first)
                for first, stop in zip(
                    group_starts, [*group_starts[1:], batch.num_rows]
                )
            ]
            for start in range(0, len(slices), _GROUPS_PER_BATCH):
                groups = [
                    _build_group_row(rows, bounds)
                    for rows in slices[start : start + _GROUPS_PER_BATCH]
                ]
                yield {name: [group[name] for group in groups] for name in groups[0]}

    sort_keys = ["kin", "n_shingles", "node"]
    sorted_sets = (
        token_sets.drop("digest")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    groups = map_partitions(
        sorted_sets,
        group_partition,
        f"{_GROUP_FIELDS}, {_EDGES_FIELD}, {_POSTINGS_FIELD}",
    )
    return materialize(
        groups.withColumn("group_id", monotonically_increasing_id()), "groups"
    )


def _find_group_starts(token_sets: pa.RecordBatch, group_size: int) -> list[int]:
    is_bucket_start = is_run_start(np.asarray(token_sets["kin"]))
    bucket_starts = np.flatnonzero(is_bucket_start)[np.cumsum(is_bucket_start) - 1]
    token_offsets = lengths_to_offsets(np.asarray(token_sets["n_shingles"]))[:-1]
    split_by_count = (np.arange(token_sets.num_rows) - bucket_starts) // group_size
    split_by_tokens = (token_offsets - token_offsets[bucket_starts]) // _GROUP_TOKENS
    return np.flatnonzero(
        is_bucket_start | is_run_start(split_by_count) | is_run_start(split_by_tokens)
    ).tolist()


def _build_group_row(
    token_sets: pa.RecordBatch, bounds: _JaccardBounds
) -> dict[str, object]:
    members = np.asarray(token_sets["node"])
    sizes = np.asarray(token_sets["n_shingles"])
    tokens, offsets = unpack_list_column(token_sets["tokens"])
    union, column, local_counts = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    membership = np.zeros((len(members), len(union)), np.uint8)
    membership[offsets_to_row_indices(offsets), column] = 1
    group = _TokenSetGroup(members, sizes, union, np.packbits(membership, axis=1))
    roots = find_component_roots(
        len(members), *group.matches(group.holds, sizes, bounds).nonzero()
    )

    # A posting represents the connected members that have a token in their prefix (rarest tokens).
    # Positional filter: if it is a pair's first shared token, only the tokens from there on can overlap.
    # So ``reach`` is the maximum size of a matching set, and ``smallest`` is the minimum size of a member
    # that can be the smaller set of a pair. Tokens that occur in no other group need no posting.
    frequencies, prefix_offsets = unpack_list_column(token_sets["frequencies"])
    row = offsets_to_row_indices(prefix_offsets)
    token_idx = concat_ranges(offsets[:-1], np.diff(prefix_offsets))
    in_other_groups = frequencies > local_counts[column[token_idx]]
    row = row[in_other_groups]
    token_idx = token_idx[in_other_groups]
    max_match_sizes = np.minimum(
        bounds.largest_partner(offsets[row + 1] - token_idx, sizes[row]), sizes[row]
    )
    eligible_sizes = np.where(
        max_match_sizes == sizes[row], sizes[row], np.iinfo(np.int64).max
    )
    posting_keys = column[token_idx] * len(members) + roots[row]
    order = np.argsort(posting_keys)
    posting_starts = run_starts(posting_keys[order])
    postings = (
        tokens[token_idx[order[posting_starts]]],
        members[roots[row[order[posting_starts]]]],
        np.minimum.reduceat(eligible_sizes[order], posting_starts),
        np.maximum.reduceat(max_match_sizes[order], posting_starts),
    )
    return vars(group) | {
        "holds": group.holds.tobytes(),
        "links": _build_spanning_edges(members, roots),
        "cells": list(zip(*(values.tolist() for values in postings))),
    }


def _build_spanning_edges(
    nodes: np.ndarray, roots: np.ndarray
) -> list[tuple[int, int]]:
    return [(a, b) for a, b in zip(nodes[roots].tolist(), nodes.tolist()) if a != b]


def _compute_components(groups: DataFrame, bounds: _JaccardBounds) -> DataFrame:
    postings = groups.selectExpr("group_id", "inline(cells)")
    hubs = aggregate(
        postings,
        ["token"],
        hub="min(struct(smallest, node, group_id))",
        farthest="max(reach)",
    )
    postings = lookup_join(
        postings, hubs.filter("hub.smallest <= farthest"), ["token"], "inner"
    )
    postings = postings.selectExpr(
        "*", "reach >= hub.smallest AS asks", "smallest <= farthest AS answers"
    )
    postings = materialize(postings.filter("asks OR answers"), "cells")

    hub_pairs = postings.filter("asks").selectExpr(
        "group_id AS asking", "hub.group_id AS asked"
    )
    edges = groups.selectExpr("inline(links)").union(
        _find_cross_group_edges(hub_pairs, groups, bounds)
    )
    components = label_components(edges)
    extra_edges = _find_cross_group_edges(
        _find_candidate_group_pairs(postings, components), groups, bounds
    )
    return (
        components
        if extra_edges.isEmpty()
        else label_components(components.toDF("a", "b").union(extra_edges))
    )


def _find_candidate_group_pairs(
    postings: DataFrame, components: DataFrame
) -> DataFrame:
    """Find group pairs that share a token across different components. The hub's component is never self-joined."""
    postings = postings.withColumn("hub_node", col("hub.node"))
    postings = lookup_join(
        postings, components.toDF("hub_node", "hub_component"), ["hub_node"]
    )
    postings = postings.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    postings = materialize(
        postings.withColumn(
            "with_hub", expr("component = coalesce(hub_component, hub_node)")
        ),
        "cells",
    )

    # Postings outside the hub's component probe both inside and outside it; those inside probe only outside.
    join_key_expr = (
        "explode(IF(with_hub, array(false), array(false, true))) AS with_hub"
    )
    probe_postings = postings.filter("asks").selectExpr(
        "token", join_key_expr, "group_id AS asking", "reach", "component"
    )
    index_postings = postings.filter("answers AND group_id != hub.group_id").selectExpr(
        "token",
        "with_hub",
        "group_id AS asked",
        "smallest",
        "component AS other_component",
    )
    return probe_postings.join(index_postings, ["token", "with_hub"]).filter(
        "smallest <= reach AND component != other_component"
    )


def _find_cross_group_edges(
    pairs: DataFrame, groups: DataFrame, bounds: _JaccardBounds
) -> DataFrame:
    """Return spanning edges for the matches between each probe (``asking``) and index (``asked``) group."""

    def compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            edges = []
            for pair in zip(batch["asking_group"], batch["asked_group"]):
                probe_group, index_group = map(_TokenSetGroup.from_struct, pair)
                left, right = probe_group.links_to(index_group, bounds).nonzero()
                nodes = np.concatenate([probe_group.members, index_group.members])
                edges.append(
                    _build_spanning_edges(
                        nodes,
                        find_component_roots(
                            len(nodes), left, right + len(probe_group.members)
                        ),
                    )
                )
            yield {"links": edges}

    joined_pairs = distinct_pairs = materialize(
        pairs.select("asking", "asked").filter("asking != asked").distinct(), "meetings"
    )
    for side in ("asked", "asking"):
        group_lookup = groups.selectExpr(
            f"group_id AS {side}", f"(members, sizes, tokens, holds) AS {side}_group"
        )
        joined_pairs = lookup_join(
            joined_pairs,
            group_lookup,
            [side],
            "inner",
            skew_of=distinct_pairs,
            row_weight=_PAIR_ROW_WEIGHT,
        )
    return materialize(
        map_partitions(joined_pairs, compare_groups, _EDGES_FIELD).selectExpr(
            "inline(links)"
        ),
        "links",
    )
