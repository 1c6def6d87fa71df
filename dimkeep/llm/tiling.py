"""Benchmark contamination detection using greedy string tiling with running Karp-Rabin (Wise, 1993).

A *tile* is a run of words shared by a benchmark item and a document. Tiles never overlap and may occur
in any order, so an item is detected even if its sentences are reordered or scattered. Candidate pairs
are generated by joining on *seeds*, the hashes of word n-grams of length ``min_match``. Only document
segments covered by a benchmark seed are emitted by the task that reads the document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from dimkeep.llm.arrays import build_list_column, is_run_start
from dimkeep.llm.runtime import Columns, select_corpus_texts, map_partitions, map_texts
from dimkeep.llm.words import Words, hash_ngrams
from dimkeep.operators.grouping import aggregate
from dimkeep.operators.skew import lookup_join
from dimkeep.sources.scratch import materialize

# The seed filter is a bitmap with this many bits per seed, capped at 32 MB. It is built in pages sized
# for Spark's bitmap functions. A saturated filter only passes more false positives to the join.
_FILTER_BITS_PER_SEED = 1 << 12
_MAX_FILTER_BITS = 1 << 28
_PAGE_BITS = 1 << 15

# Base and prime modulus of the rolling hash.
_BASE, _MODULUS = 1_000_003, (1 << 61) - 1

# Sentinel that separates a document's segments and never equals a word hash.
_GAP = 0


class Tile(NamedTuple):
    item_start: int
    text_start: int
    length: int


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``coverage`` and ``tiles`` for each contaminated document-item pair.

    ``coverage`` is the fraction of the item's words covered by tiles of at least ``min_match`` words.
    Pairs with coverage of at least ``threshold`` are returned. Words are lowercased alphanumeric runs,
    and tile positions are word offsets. ``benchmark`` needs ``item_id`` and ``text``, and can be any size.

    Texts and items with fewer than ``min_match`` words, including null and empty ones, never match. Texts
    are searched in full regardless of length. Each row is evaluated independently, even if its id is null
    or duplicated. Ties on match length are broken by earliest position in the item, then in the document.
    Other columns are ignored. If either input is empty, the result is empty.
    """
    if min_match < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "min_match must be at least 1, and threshold above 0 and at most 1"
        )
    items = _filter_by_seeds(
        select_corpus_texts(benchmark.selectExpr("item_id AS doc_id", "text")),
        min_match,
        None,
    )
    items = items.selectExpr(
        "serial AS item", "doc_id AS item_id", "words AS item_words", "seeds"
    )
    item_seeds = materialize(
        _flag_selective_seeds(items, min_match, threshold), "seeds"
    )
    texts = _filter_by_seeds(
        select_corpus_texts(documents), min_match, _build_seed_filter(item_seeds)
    )

    text_seeds = texts.selectExpr("serial", "explode(array_distinct(seeds)) AS seed")
    shared_seeds = lookup_join(
        text_seeds, item_seeds.filter("telling"), ["seed"], "inner"
    )
    candidates = aggregate(
        shared_seeds, ["serial", "item"], enough="count(*) >= max(n_needed)"
    ).filter("enough")
    candidates = lookup_join(candidates, items.drop("seeds"), ["item"], "inner").join(
        texts.drop("seeds"), "serial"
    )
    scored_pairs = map_partitions(
        candidates.select("doc_id", "item_id", "item_words", "words", "places"),
        partial(_tile_pairs, min_match=min_match),
        "doc_id bigint, item_id bigint, coverage double, "
        "tiles array<struct<item_start: int, text_start: int, length: int>>",
    )
    return scored_pairs.filter(col("coverage") >= threshold)


def greedy_string_tiling(
    item: Sequence[int], text: Sequence[int], min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest unmarked match until no match of at least ``min_match`` words remains."""
    item, text, tiles = list(item), list(text), []
    search_length = max(min(len(item), len(text)), min_match)
    while True:
        matches = _find_maximal_matches(item, text, search_length)
        if not matches:
            if search_length == min_match:
                return tiles
            search_length = max(search_length // 2, min_match)
        max_length = max((match.length for match in matches), default=0)
        for tile in sorted(match for match in matches if match.length == max_length):
            item_slice, text_slice = (
                slice(start, start + max_length)
                for start in (tile.item_start, tile.text_start)
            )
            if None not in item[item_slice] and None not in text[text_slice]:
                item[item_slice] = text[text_slice] = [None] * max_length
                tiles.append(tile)


def _find_maximal_matches(
    item: list[int | None], text: list[int | None], search_length: int
) -> list[Tile]:
    """Return the maximal matches of at least ``search_length`` unmarked words. Marked words are None."""
    starts_by_hash = defaultdict(list)
    for start, hash_value in _rolling_hashes(item, search_length):
        starts_by_hash[hash_value].append(start)
    matches = []
    for text_start, hash_value in _rolling_hashes(text, search_length):
        for item_start in starts_by_hash.get(hash_value, ()):
            if (
                item_start
                and text_start
                and item[item_start - 1] is not None
                and item[item_start - 1] == text[text_start - 1]
            ):
                continue
            pairs = zip(item[item_start:], text[text_start : text_start + len(item)])
            length = len(
                list(
                    takewhile(
                        lambda pair: pair[0] is not None and pair[0] == pair[1], pairs
                    )
                )
            )
            if length >= search_length:
                matches.append(Tile(item_start, text_start, length))
    return matches


def _rolling_hashes(words: list[int | None], length: int) -> Iterator[tuple[int, int]]:
    """Yield the start offset and hash of every window of ``length`` consecutive unmarked words."""
    outgoing_weight = pow(_BASE, length, _MODULUS)
    hash_value = 0
    n_unmarked = 0
    for position, word in enumerate(words):
        if word is None:
            hash_value = n_unmarked = 0
            continue
        outgoing = words[position - length] if n_unmarked >= length else 0
        hash_value = (hash_value * _BASE + word - outgoing * outgoing_weight) % _MODULUS
        n_unmarked = n_unmarked + 1
        if n_unmarked >= length:
            yield position - length + 1, hash_value


def _filter_by_seeds(
    texts: DataFrame, min_match: int, seed_filter: Broadcast | None
) -> DataFrame:
    """Keep texts with seeds that pass the filter, returning those seeds, the words they cover and a surrogate key."""
    segments = map_texts(
        texts,
        partial(_extract_seed_segments, min_match=min_match, seed_filter=seed_filter),
        "doc_id bigint, seeds array<bigint>, words array<bigint>, places array<int>",
    )
    texts_with_seeds = segments.filter("size(seeds) > 0")
    return materialize(
        texts_with_seeds.withColumn("serial", monotonically_increasing_id()), "seeded"
    )


def _extract_seed_segments(
    rows: pa.RecordBatch, min_match: int, seed_filter: Broadcast | None
) -> Columns:
    words = Words.alphanumeric(rows["text"])
    hashes = words.hashes() | 1
    seeds, starts = hash_ngrams(hashes, words.offsets, min_match)
    seeds >>= 1
    if seed_filter is not None:
        bit_idx = seeds.view(np.int64) & (8 * len(seed_filter.value) - 1)
        hits = np.flatnonzero(
            seed_filter.value[bit_idx >> 3] >> (bit_idx.astype(np.uint8) & 7) & 1
        )
        seeds, starts = seeds[hits], starts[hits]
    covered_idx = np.unique(starts[:, None] + np.arange(min_match))
    bounds = np.searchsorted(covered_idx, words.offsets)
    return {
        "doc_id": rows["doc_id"],
        "seeds": build_list_column(seeds, np.searchsorted(starts, words.offsets)),
        "words": build_list_column(hashes[covered_idx], bounds),
        "places": build_list_column(
            covered_idx - np.repeat(words.offsets[:-1], np.diff(bounds)), bounds
        ),
    }


def _flag_selective_seeds(
    items: DataFrame, min_match: int, threshold: float
) -> DataFrame:
    """Flag each item's selective seeds (``telling``) and compute how many a match must share (``n_needed``).

    Tiles covering c words contain at least c / min_match of the item's seeds. Half that number can be
    skipped, so the seeds most frequent across items, such as question boilerplate, are excluded from the join.
    """
    min_seeds_expr = (
        f"greatest(floor({threshold} * size(item_words) / {min_match}), 1) AS n_least"
    )
    seeds = items.selectExpr("item", min_seeds_expr, "explode(seeds) AS seed")
    seeds_with_counts = lookup_join(
        seeds, aggregate(seeds, ["seed"], n_uses="count(*)"), ["seed"]
    )
    is_selective_expr = "row_number() OVER (PARTITION BY item ORDER BY n_uses DESC, seed) > n_least DIV 2 AS telling"
    return seeds_with_counts.selectExpr(
        "item", "seed", is_selective_expr, "n_least - n_least DIV 2 AS n_needed"
    )


def _build_seed_filter(seeds: DataFrame) -> Broadcast:
    n_bits = min(
        max(1 << (seeds.count() * _FILTER_BITS_PER_SEED).bit_length(), _PAGE_BITS),
        _MAX_FILTER_BITS,
    )
    pages = aggregate(
        seeds,
        [f"seed % {n_bits} DIV {_PAGE_BITS}"],
        bits=f"bitmap_construct_agg(seed % {_PAGE_BITS})",
    )
    bitmap = np.zeros((n_bits // _PAGE_BITS, _PAGE_BITS // 8), np.uint8)
    for page, bits in pages.collect():
        bitmap[page] = np.frombuffer(bits, np.uint8)
    return seeds.sparkSession.sparkContext.broadcast(bitmap.ravel())


def _tile_pairs(batches: Iterator[pa.RecordBatch], min_match: int) -> Iterator[Columns]:
    for batch in batches:
        coverages, tilings = [], []
        for item, words, positions in zip(
            batch["item_words"], batch["words"], batch["places"]
        ):
            positions = positions.values.to_numpy()
            gaps = np.flatnonzero(is_run_start(positions - np.arange(len(positions))))
            text, positions = (
                np.insert(words.values.to_numpy(), gaps, _GAP),
                np.insert(positions, gaps, -1).tolist(),
            )
            tiles = greedy_string_tiling(
                item.values.to_numpy().tolist(), text.tolist(), min_match
            )
            coverages.append(sum(tile.length for tile in tiles) / len(item))
            tilings.append(
                [
                    (tile.item_start, positions[tile.text_start], tile.length)
                    for tile in sorted(tiles)
                ]
            )
        yield {
            "doc_id": batch["doc_id"],
            "item_id": batch["item_id"],
            "coverage": coverages,
            "tiles": tilings,
        }
