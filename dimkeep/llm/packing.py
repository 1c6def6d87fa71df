"""Pack documents into training sequences using best-fit decreasing and swap-based local search.

Only documents longer than a sequence are split (Ding et al., ICML 2024). The chunks are hash-partitioned
into groups of bounded size. Each group is packed by best-fit decreasing and improved by swaps between its
underfull bins that increase the sum of squared loads (Fleszar and Hindi, 2002). That sum grows
whenever tokens move from an emptier bin to a fuller one, so the search drives bins to be full or empty.
"""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id, struct

from dimkeep.llm.arrays import (
    build_binary_column,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)
from dimkeep.llm.runtime import (
    Columns,
    VocabularyFile,
    select_corpus_texts,
    map_groups,
    map_texts,
)
from dimkeep.llm.tokenizing import encoder_for
from dimkeep.sources.scratch import materialize


def chunk_documents(
    documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int
) -> DataFrame:
    """Return ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32) for each chunk.

    Each document is tokenized, terminated with ``end_id`` and split every ``capacity`` tokens, without
    truncation. A null or empty text gives a single one-token chunk. Each row is a separate document, even
    if its id is null or duplicated. Other columns are ignored, and empty input gives no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    vocabulary = VocabularyFile(documents.sparkSession, tokenizer_file)

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = encoder_for(vocabulary).encode(batch["text"], end_id)
        n_chunks = -(-np.diff(offsets) // capacity)
        row_idx = offsets_to_row_indices(lengths_to_offsets(n_chunks))
        chunk_idx = concat_ranges(0, n_chunks)
        chunk_offsets = np.append(offsets[row_idx] + chunk_idx * capacity, len(ids))
        return {
            "doc_id": batch["doc_id"].take(row_idx),
            "piece": chunk_idx,
            "start": chunk_idx * capacity,
            "length": np.diff(chunk_offsets),
            "ids": build_binary_column(ids.astype("<u4", copy=False), chunk_offsets),
        }

    return map_texts(
        select_corpus_texts(documents),
        chunk_batch,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_chunks(
    chunks: DataFrame, capacity: int, group_pieces: int = 20_000
) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and an ``offset`` in that sequence.

    Sequences are filled contiguously from offset 0 and have arbitrary ids. Each group of about
    ``group_pieces`` chunks is packed independently, which wastes at most one partially filled sequence per
    group. All columns are preserved, except that ``sequence_id`` and ``offset`` are overwritten if present.
    Duplicate rows are packed as separate items. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``.
    """
    payload = chunks.drop("sequence_id", "offset")
    indexed_chunks = payload.select(
        monotonically_increasing_id().alias("item"), "length", struct("*").alias("row")
    )
    indexed_chunks = materialize(indexed_chunks, "pieces")
    n_chunks, n_valid = indexed_chunks.selectExpr(
        "count(*)", f"count_if(length BETWEEN 1 AND {capacity})"
    ).first()
    if n_valid < n_chunks:
        raise ValueError(
            f"{n_chunks - n_valid} pieces have no length from 1 to {capacity}"
        )
    n_groups = max(math.ceil(n_chunks / group_pieces), 1)
    lengths = indexed_chunks.selectExpr(
        "item", "length", f"pmod(xxhash64(item), {n_groups}) AS bunch"
    )
    assignments = map_groups(
        lengths.repartition(n_groups, "bunch"),
        "bunch",
        partial(_pack_group, capacity=capacity),
        "item bigint, sequence_id bigint, offset bigint",
    )
    return indexed_chunks.join(assignments, "item").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = expr(
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"
    )
    ids_expr = (
        "aggregate(pieces.ids, X'', (before, piece) -> concat(before, piece)) AS ids"
    )
    sequences = packed_chunks.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.selectExpr(
        "sequence_id", ids_expr, "pieces.doc_id AS doc_ids", "pieces.offset AS offsets"
    )


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Assign each item, largest first, to the fullest bin it fits in. Return the item indices in each bin."""
    bins: list[list[int]] = []
    bins_by_load = _BinIndex()
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        load = bins_by_load.largest_up_to(capacity - sizes[item])
        if load:
            bin_id = bins_by_load.one_with(load)
            bins_by_load.remove(load, bin_id)
        else:
            bin_id = len(bins)
            bins.append([])
        bins[bin_id].append(item)
        bins_by_load.add(load + sizes[item], bin_id)
    return bins


def improve_by_swaps(
    bins: Sequence[Sequence[int]], sizes: Sequence[int], capacity: int
) -> list[list[int]]:
    """Move and swap items until the bin count reaches its lower bound or the sum of squared loads stops improving."""
    search = _SwapSearch([list(items) for items in bins], sizes, capacity)
    while len(search.bins) > math.ceil(sum(sizes) / capacity):
        if not (search.sweep() or search.free_small_items() and search.sweep()):
            break
        search.bins = [items for items in search.bins if items]
    return search.bins


class _BinIndex:
    """An index of bins keyed by positive size. A bitmap of the sizes in use gives fast best-fit lookups."""

    def __init__(self) -> None:
        self._bins: defaultdict[int, dict[int, None]] = defaultdict(dict)
        self._in_use = 1

    def add(self, size: int, bin_id: int) -> None:
        self._bins[size][bin_id] = None
        self._in_use |= 1 << size

    def remove(self, size: int, bin_id: int) -> None:
        del self._bins[size][bin_id]
        if not self._bins[size]:
            self._in_use ^= 1 << size

    def largest_up_to(self, limit: int) -> int:
        """Return the largest indexed size that is at most ``limit``, or 0 if there is none."""
        return (self._in_use & ((2 << limit) - 1)).bit_length() - 1

    def one_with(self, size: int) -> int:
        return next(iter(self._bins[size]))


class _SwapSearch:
    """Local search that swaps subsets of up to two items, covering moves, one-for-one and two-for-one swaps."""

    def __init__(
        self, bins: list[list[int]], sizes: Sequence[int], capacity: int
    ) -> None:
        self.bins = bins
        self._sizes = sizes
        self._capacity = capacity
        self._on_offer = _BinIndex()

    def sweep(self) -> bool:
        """Fill each underfull bin, fullest first, from emptier bins. Return whether any bin improved."""
        improved = False
        for bin_id in reversed(self._offer_underfull()):
            self._withdraw(bin_id)
            while self.bins[bin_id] and self._top_up(bin_id):
                improved = True
        return improved

    def free_small_items(self) -> bool:
        """Swap subsets in full bins for ones of equal total size whose smallest item is larger.

        Loads are unchanged, but underfull bins receive small items that help the search escape a local
        optimum. Return whether any swap was made.
        """
        swapped = False
        for bin_id in sorted(
            set(range(len(self.bins))).difference(self._offer_underfull())
        ):
            for size, outgoing in self._bundles(bin_id).items():
                if size and self._on_offer.largest_up_to(size) == size:
                    source_bin = self._on_offer.one_with(size)
                    incoming = self._bundles(source_bin)[size]
                    if min(self._sizes[item] for item in outgoing) < min(
                        self._sizes[item] for item in incoming
                    ):
                        self._exchange(bin_id, outgoing, source_bin, incoming)
                        swapped = True
                        break
        return swapped

    def _top_up(self, target_bin: int) -> bool:
        slack = self._capacity - self._fill(target_bin)
        subsets = self._bundles(target_bin)
        gain, outgoing_size = max(
            (self._on_offer.largest_up_to(size + slack) - size, size)
            for size in subsets
        )
        if gain > 0:
            source_bin = self._on_offer.one_with(outgoing_size + gain)
            self._exchange(
                target_bin,
                subsets[outgoing_size],
                source_bin,
                self._bundles(source_bin)[outgoing_size + gain],
            )
        return gain > 0

    def _exchange(
        self,
        target_bin: int,
        outgoing: tuple[int, ...],
        source_bin: int,
        incoming: tuple[int, ...],
    ) -> None:
        self._withdraw(source_bin)
        for bin_id, removed, added in (
            (target_bin, outgoing, incoming),
            (source_bin, incoming, outgoing),
        ):
            self.bins[bin_id] = [
                *(item for item in self.bins[bin_id] if item not in removed),
                *added,
            ]
        self._offer(source_bin)

    def _offer_underfull(self) -> list[int]:
        """Rebuild the swap candidate index from the underfull bins and return their ids by ascending load."""
        self._on_offer = _BinIndex()
        underfull = [
            bin_id
            for bin_id in range(len(self.bins))
            if self._fill(bin_id) < self._capacity
        ]
        underfull.sort(key=self._fill)
        for bin_id in underfull:
            self._offer(bin_id)
        return underfull

    def _bundles(self, bin_id: int) -> dict[int, tuple[int, ...]]:
        """Map each achievable total size to one subset of up to two items from the bin."""
        by_size = itertools.groupby(
            sorted(self.bins[bin_id], key=self._sizes.__getitem__),
            self._sizes.__getitem__,
        )
        items = [
            item
            for _, same_size_items in by_size
            for item in itertools.islice(same_size_items, 2)
        ]
        subsets = (
            subset
            for n_items in (2, 1, 0)
            for subset in itertools.combinations(items, n_items)
        )
        return {sum(self._sizes[item] for item in subset): subset for subset in subsets}

    def _offer(self, bin_id: int) -> None:
        for size in filter(None, self._bundles(bin_id)):
            self._on_offer.add(size, bin_id)

    def _withdraw(self, bin_id: int) -> None:
        for size in filter(None, self._bundles(bin_id)):
            self._on_offer.remove(size, bin_id)

    def _fill(self, bin_id: int) -> int:
        return sum(self._sizes[item] for item in self.bins[bin_id])


def _pack_group(group: pa.Table, capacity: int) -> Iterator[Columns]:
    group = group.sort_by("item")
    items = np.asarray(group["item"])
    lengths = np.asarray(group["length"])
    sizes = lengths.tolist()
    bins = improve_by_swaps(best_fit_decreasing(sizes, capacity), sizes, capacity)
    order = np.concatenate(bins)
    bin_offsets = lengths_to_offsets([len(bin_items) for bin_items in bins])
    bin_starts = bin_offsets[offsets_to_row_indices(bin_offsets)]
    token_offsets = lengths_to_offsets(lengths[order])[:-1]
    yield {
        "item": items[order],
        "sequence_id": items[order][bin_starts],
        "offset": token_offsets - token_offsets[bin_starts],
    }
