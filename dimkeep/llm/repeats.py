"""Distributed exact substring deduplication using suffix arrays (Lee et al., ACL 2022).

A *window* is ``min_bytes`` consecutive bytes of one text. A corpus-wide suffix array would make
identical windows adjacent, but is too large for one machine. Windows are instead partitioned into
buckets so that identical ones are co-located, and a suffix array is built per bucket:

1. A window's *anchor* (minimizer) is the minimum hash over its substrings of a third of its length.
   Identical windows have the same anchor, so a window whose anchor occurs once in the corpus is unique.
2. All other windows are bucketed by their anchor's *owner*, one of the locations where it occurs.
   Consecutive windows usually share an owner and are shuffled as a single text *segment*.
3. A hot (very frequent) anchor would skew its bucket, so its segments are salted across several
   buckets. The few distinct windows shared between those buckets are compared in a second pass.

Hashes only determine which windows are compared. Equality is always checked on the raw bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, octet_length

from dimkeep.llm.arrays import (
    GOLDEN_GAMMA,
    build_binary_column,
    unpack_binary_column,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_lengths,
    run_starts,
    is_run_start,
)
from dimkeep.llm.blocks import (
    BLOCK_BYTES,
    TEXT_DIGEST,
    Blocks,
    DistinctTexts,
    KeyCounts,
    GlobalCounts,
    assign_blocks,
)
from dimkeep.llm.runtime import (
    Columns,
    select_corpus_texts,
    map_groups,
    map_texts,
    iter_text_slices,
)
from dimkeep.llm.suffix_array import suffix_array
from dimkeep.operators.grouping import aggregate, join_null_safe
from dimkeep.operators.skew import lookup_join
from dimkeep.settings import Setting
from dimkeep.sources.scratch import materialize

# Anchors that occur more often than this are treated as hot keys and salted across several buckets.
HOT_ANCHOR_THRESHOLD = Setting("spark.dimkeep.llm.crowdedAnchor", 512)

_OWNER_BYTES = 2048
_MAX_SEGMENT_BYTES = 1 << 15
_BUCKETS_PER_BLOCK = 6
_HASH_BATCH_SIZE = 1 << 15
_COMPARE_BATCH_SIZE = 1 << 13

_SPAN_SCHEMA = "digest binary, start bigint, stop bigint"


def find_repeated_spans(texts: DistinctTexts, min_bytes: int = 200) -> DataFrame:
    """Return the ``digest`` (SHA-256 of the text), ``start`` and ``stop`` of each repeated byte range.

    Spans may overlap. Together they cover every ``min_bytes``-byte substring that also occurs at another
    position, in the same row or a different one. Duplicate texts of at least that length are fully covered.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    spark = texts.members.sparkSession
    segments = texts.blocks.join_counts(
        partial(_count_anchors, width=min_bytes),
        partial(
            _split_segments, width=min_bytes, crowd=HOT_ANCHOR_THRESHOLD.read(spark)
        ),
        "digest binary, start bigint, route bigint, crowded boolean, bytes binary",
    )
    segments = materialize(
        segments.withColumn("n_bytes", octet_length("bytes")), "stretches"
    )
    spans = texts.classes.filter(f"n_copies > 1 AND n_bytes >= {min_bytes}")
    spans = spans.selectExpr("digest", "0L AS start", "CAST(n_bytes AS bigint) AS stop")
    for is_hot, n_bytes in segments.groupBy("crowded").sum("n_bytes").collect():
        n_buckets = math.ceil(n_bytes * _BUCKETS_PER_BLOCK / BLOCK_BYTES.read(spark))
        rows = assign_blocks(
            segments.filter(col("crowded") == is_hot), n_buckets, "route"
        )
        buckets = Blocks(rows.select("block", "digest", "start", "bytes"), n_buckets)
        spans = spans.unionByName(
            (_search_hot_buckets if is_hot else _search_buckets)(buckets, min_bytes)
        )
    return spans


def remove_repeats(documents: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove every occurrence of each substring repeated in the input (see :func:`find_repeated_spans`).

    Returns one row per input row, with ``doc_id``, ``n_bytes``, the maximal removed ``spans``, ``kept``
    (the remaining bytes) and ``text`` (those bytes decoded, dropping partially removed characters).
    All input columns except ``text`` are nested in a ``row`` struct to avoid name collisions.

    Null texts are treated as empty, but their ``text`` stays null. Texts shorter than ``min_bytes`` are
    unchanged. Duplicate rows count as repeats of each other. Ids are passed through, including nulls.
    Empty input returns no rows. Each text is processed by a single task, regardless of its length.
    """
    distinct_texts = DistinctTexts(documents)
    spans = aggregate(
        find_repeated_spans(distinct_texts, min_bytes),
        ["digest"],
        spans="sort_array(collect_list((start, stop)))",
    )
    doc_digests = distinct_texts.members.select("doc_id", "digest")
    spans = lookup_join(
        doc_digests.distinct(),
        materialize(spans, "spans"),
        ["digest"],
        "inner",
        skew_of=doc_digests,
    )

    # Join on doc_id too, to avoid skew from duplicate texts. Spans grow with the corpus, so don't broadcast them.
    passthrough_columns = ", ".join(
        f"`{name.replace('`', '``')}`"
        for name in documents.columns
        if name.lower() != "text"
    )
    texts = select_corpus_texts(
        documents, "text IS NULL AS no_text", f"struct({passthrough_columns}) AS row"
    )
    texts = texts.withColumn("digest", expr(TEXT_DIGEST))
    texts_with_spans = join_null_safe(
        texts, spans.hint("merge"), ["doc_id", "digest"], "left"
    )
    return map_texts(
        texts_with_spans.drop("digest"),
        _remove_spans,
        "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, stop: bigint>>, kept binary, text string, "
        + texts.select("row").schema.toNullable().toDDL(),
    )


def _remove_spans(rows: pa.RecordBatch) -> Columns:
    texts = rows["text"].cast(pa.large_binary()).to_pylist()
    spans = [_merge_spans(row_spans or []) for row_spans in rows["spans"].to_pylist()]
    retained_parts = []
    for text, removed_spans in zip(texts, spans):
        bounds = [0, *(bound for span in removed_spans for bound in span), len(text)]
        retained_parts.append(
            [text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])]
        )
    return {
        "doc_id": rows["doc_id"],
        "n_bytes": [len(text) for text in texts],
        "spans": spans,
        "kept": [b"".join(parts) for parts in retained_parts],
        "text": [
            None if is_null else "".join(part.decode(errors="ignore") for part in parts)
            for parts, is_null in zip(retained_parts, rows["no_text"].to_pylist())
        ],
        "row": rows["row"],
    }


def _merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    merged = []
    for span in spans:
        if merged and span["start"] <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], span["stop"])
        else:
            merged.append((span["start"], span["stop"]))
    return merged


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return the Karp-Rabin hash of every ``width``-byte window, with the lowest bit set."""
    n_hashes = max(len(data) - width + 1, 0)
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(np.cumprod(np.full(len(data), GOLDEN_GAMMA)) * data, out=prefix_sums[1:])
    inverse_powers = np.full(n_hashes, np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64)))
    inverse_powers[:1] = 1
    return (prefix_sums[width:] - prefix_sums[:n_hashes]) * np.cumprod(
        inverse_powers
    ) | 1


def _sliding_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Return the sliding minimum or maximum over ``width`` consecutive values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reducer(values[:-step], values[step:])
        current_width = current_width + step
    return values


class _AnchoredTexts:
    """Anchor hashes for each window in a batch of texts. Windows that cross a text boundary get anchor 0."""

    def __init__(self, rows: pa.Table, width: int) -> None:
        data, self.offsets = unpack_binary_column(rows["text"])
        anchor_bytes = math.ceil(width / 3)
        self._n_choices = width - anchor_bytes + 1
        self._hashes = _rolling_hashes(data, anchor_bytes)
        self.anchors = _sliding_extreme(
            np.minimum, self._hashes, self._n_choices
        ).copy()
        for end in self.offsets[1:-1]:
            self.anchors[max(end - width + 1, 0) : end] = 0

    def occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the key and position of every substring that is a window's anchor, including ties."""
        if not len(self.anchors):
            return self.anchors, np.empty(0, np.int64)
        padding = np.zeros(self._n_choices - 1, np.uint64)
        max_anchors = _sliding_extreme(
            np.maximum,
            np.concatenate([padding, self.anchors, padding]),
            self._n_choices,
        )
        positions = np.flatnonzero(max_anchors == self._hashes)
        return mix64(self._hashes[positions]), positions

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the key, start and length of each run of windows with the same text and anchor."""
        is_start = is_run_start(self.anchors)
        is_start[::_MAX_SEGMENT_BYTES] = True
        is_start[self.offsets[self.offsets < len(is_start)]] = True
        starts = np.flatnonzero(is_start)
        lengths = run_lengths(starts, len(is_start))
        is_valid = self.anchors[starts] != 0
        return (
            mix64(self.anchors[starts[is_valid]]),
            starts[is_valid],
            lengths[is_valid],
        )


def _iter_anchored_slices(
    block: pa.Table, width: int
) -> Iterator[tuple[int, _AnchoredTexts]]:
    """Yield the starting byte offset and anchors for each slice of a block."""
    offset = 0
    for rows in iter_text_slices(block, _HASH_BATCH_SIZE):
        anchored = _AnchoredTexts(rows, width)
        yield offset, anchored
        offset += anchored.offsets[-1]


def _text_seeds(block: pa.Table) -> np.ndarray:
    return np.frombuffer(unpack_binary_column(block["digest"])[0].tobytes(), np.uint64)[
        ::4
    ]


def _count_anchors(block: pa.Table, width: int) -> KeyCounts:
    occurrences = [
        (offset, *anchored.occurrences())
        for offset, anchored in _iter_anchored_slices(block, width)
    ]
    keys = np.concatenate([keys for _, keys, _ in occurrences])
    positions = np.concatenate(
        [offset + positions for offset, _, positions in occurrences]
    )
    offsets = unpack_binary_column(block["text"])[1]
    row_idx = np.searchsorted(offsets, positions, "right") - 1
    location_ids = (
        mix64(
            _text_seeds(block)[row_idx]
            + ((positions - offsets[row_idx]) // _OWNER_BYTES).astype(np.uint64)
        )
        >> 1
        | 1
    )
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    return KeyCounts(
        keys[order][starts],
        run_lengths(starts, len(keys)),
        np.minimum.reduceat(location_ids[order], starts),
    )


def _split_segments(
    block: pa.Table, totals: GlobalCounts, width: int, crowd: int
) -> Iterator[Columns]:
    runs = [
        (offset, *anchored.runs())
        for offset, anchored in _iter_anchored_slices(block, width)
    ]
    keys, starts, lengths = map(
        np.concatenate,
        zip(*((keys, offset + positions, n) for offset, keys, positions, n in runs)),
    )
    unique_keys, key_idx = np.unique(keys, return_inverse=True)
    is_repeated = totals.counts[key_idx] > 1
    key_idx, starts, lengths = (
        key_idx[is_repeated],
        starts[is_repeated],
        lengths[is_repeated],
    )

    data, offsets = unpack_binary_column(block["text"])
    row_idx = np.searchsorted(offsets, starts, "right") - 1
    owners = np.where(totals.counts[key_idx] > crowd, 0, totals.labels[key_idx])
    after_gap = is_run_start(starts - lengths_to_offsets(lengths)[:-1])
    first_run_idx = np.flatnonzero(
        after_gap
        | is_run_start(owners)
        | is_run_start(row_idx)
        | is_run_start(starts // _MAX_SEGMENT_BYTES)
    )
    row_idx, starts, owners = (
        row_idx[first_run_idx],
        starts[first_run_idx],
        owners[first_run_idx],
    )
    n_bytes = np.add.reduceat(lengths, first_run_idx) + width - 1

    # Hot segments with the same minimum anchor are similar, so co-locate them in salted groups of bounded size.
    min_key_idx = np.minimum.reduceat(key_idx, first_run_idx)
    n_salts = (totals.counts[min_key_idx] // crowd + 1).astype(np.uint64)
    salts = (
        mix64(
            _text_seeds(block)[row_idx] + (starts - offsets[row_idx]).astype(np.uint64)
        )
        % n_salts
    )
    yield {
        "digest": block["digest"].take(row_idx),
        "start": starts - offsets[row_idx],
        "route": np.where(
            owners == 0, (unique_keys[min_key_idx] + salts).view(np.int64), owners
        ),
        "crowded": owners == 0,
        "bytes": [
            data[start : start + length].tobytes()
            for start, length in zip(starts, n_bytes)
        ],
    }


class _SortedWindows:
    """The windows of a bucket's segments in suffix order, with identical windows grouped together."""

    def __init__(self, stretches: pa.Table, width: int) -> None:
        self._stretches, self._width = stretches, width
        self.data, self._offsets = unpack_binary_column(stretches["bytes"])
        self.window_at = sliding_window_view(self.data, width)
        is_window = np.zeros(len(self.data), bool)
        is_window[_window_starts(self._offsets, width)] = True
        suffixes = suffix_array(self.data)
        self._positions = suffixes[is_window[suffixes]]

        is_group_start = np.ones(len(self._positions), bool)
        for start in range(1, len(is_group_start), _COMPARE_BATCH_SIZE):
            windows = self.window_at[
                self._positions[start - 1 : start + _COMPARE_BATCH_SIZE]
            ]
            is_group_start[start : start + _COMPARE_BATCH_SIZE] = (
                windows[1:] != windows[:-1]
            ).any(axis=1)
        group_starts = np.flatnonzero(is_group_start)
        self.examples = self._positions[group_starts]
        self.class_sizes = run_lengths(group_starts, len(is_group_start))

    def repeated(self) -> Columns:
        """Return the spans covered by runs of windows that are duplicated within this bucket."""
        positions = np.sort(
            self._positions[np.repeat(self.class_sizes > 1, self.class_sizes)]
        )
        segment_idx = np.searchsorted(self._offsets, positions, "right")
        starts = np.flatnonzero(
            is_run_start(positions - np.arange(len(positions)))
            | is_run_start(segment_idx)
        )
        return self.spans(positions[starts], run_lengths(starts, len(positions)))

    def spans(self, positions: np.ndarray, n_windows: np.ndarray | int) -> Columns:
        """Map runs of windows to byte ranges in their source texts."""
        segment_idx = np.searchsorted(self._offsets, positions, "right") - 1
        start = (
            np.asarray(self._stretches["start"])[segment_idx]
            + positions
            - self._offsets[segment_idx]
        )
        digest = self._stretches["digest"].take(segment_idx)
        return {
            "digest": digest,
            "start": start,
            "stop": start + n_windows + self._width - 1,
        }


def _window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    return concat_ranges(offsets[:-1], np.diff(offsets) - width + 1)


def _search_buckets(buckets: Blocks, width: int) -> DataFrame:
    # Suffix sorting is expensive per byte, so repartition explicitly to stop Spark coalescing small partitions.
    rows = buckets.rows.repartition(buckets.n_blocks, "block")
    spans = map_groups(
        rows,
        "block",
        lambda stretches: [_SortedWindows(stretches, width).repeated()],
        _SPAN_SCHEMA,
    )
    return materialize(spans, "repeats")


def _search_hot_buckets(buckets: Blocks, width: int) -> DataFrame:
    """Find duplicates within each salted bucket, then check locally unique windows against other buckets."""
    candidates = Blocks(
        buckets.rows.repartition(buckets.n_blocks, "block"), buckets.n_blocks
    ).join_counts(
        partial(_count_windows, width=width),
        partial(_search_salted_buckets, width=width),
        f"{_SPAN_SCHEMA}, window binary, alone boolean",
    )
    candidates = materialize(candidates, "crowded")
    shared_windows = aggregate(
        candidates.filter("window IS NOT NULL"), ["window"], n_buckets="count(*)"
    ).filter("n_buckets > 1")
    cross_bucket_spans = candidates.filter("alone").join(
        shared_windows, "window", "left_semi"
    )
    return (
        candidates.filter("window IS NULL")
        .unionByName(cross_bucket_spans)
        .select("digest", "start", "stop")
    )


def _count_windows(stretches: pa.Table, width: int) -> KeyCounts:
    data, offsets = unpack_binary_column(stretches["bytes"])
    return KeyCounts(
        *np.unique(
            _rolling_hashes(data, width)[_window_starts(offsets, width)],
            return_counts=True,
        )
    )


def _search_salted_buckets(
    stretches: pa.Table, totals: GlobalCounts, width: int
) -> Iterator[Columns]:
    windows = _SortedWindows(stretches, width)
    spans = windows.repeated()
    yield {
        **spans,
        "window": [None] * len(spans["start"]),
        "alone": [False] * len(spans["start"]),
    }

    local_counts = _count_windows(stretches, width)
    in_other_buckets = np.isin(
        _rolling_hashes(windows.data, width)[windows.examples],
        local_counts.keys[totals.counts > local_counts.counts],
    )
    positions = windows.examples[in_other_buckets]
    yield {
        **windows.spans(positions, 1),
        "window": build_binary_column(
            windows.window_at[positions].ravel(), np.arange(len(positions) + 1) * width
        ),
        "alone": windows.class_sizes[in_other_buckets] == 1,
    }
