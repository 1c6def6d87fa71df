"""Compute corpus-wide counts of hashed keys, such as n-grams, and join them back to their source texts.

Texts are hash-partitioned into blocks of a few megabytes. The count table is hash-partitioned into
shards of roughly the same size. Processing then runs in three grouped stages:

1. each block pre-aggregates its keys, so even a hot key is shuffled only once per block;
2. each shard sums the partial counts and joins the global counts to every block's keys;
3. each block is cogrouped with its global counts, and the operator computes its output.

Each shuffled row holds all keys for one (block, shard) pair, sorted and delta-encoded. This takes
about six bytes per key, a third of the size of one row per key, and avoids per-key JVM work.

An all-to-all shuffle between blocks and shards would be quadratic in the corpus size, so fan-out and
fan-in are capped at ``FAN_OUT``. With more blocks, counts use tree aggregation: an intermediate
combiner (a *relay*) sums one key range for consecutive blocks, forwards the partial counts as a
block would, and propagates the global counts back.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from dimkeep.llm.arrays import lengths_to_offsets, run_lengths, run_starts
from dimkeep.llm.runtime import Columns, OutputSchema, select_corpus_texts, map_groups
from dimkeep.operators.grouping import aggregate
from dimkeep.settings import Setting
from dimkeep.sources.scratch import materialize

# Target bytes of text per block. A task needs about twenty times this much memory.
BLOCK_BYTES = Setting("spark.dimkeep.llm.blockBytes", 6 << 20)

# Maximum number of shuffle rows a block's keys are split into. At the default, two levels cover 400 TB in 6 MB blocks.
FAN_OUT = Setting("spark.dimkeep.llm.fanOut", 8192)

# To parallelize a small corpus across cores, blocks may shrink by up to this factor.
_MIN_BLOCK_DIVISOR = 16

TEXT_DIGEST = "unhex(sha2(text, 256))"

_KEY_COUNTS_SCHEMA = "origin int, shard int, keys binary, counts binary, labels binary"
_GLOBAL_COUNTS_SCHEMA = "origin int, shard int, counts binary, labels binary"


class KeyCounts(NamedTuple):
    """Distinct keys in ascending order, with their counts and optional positive labels."""

    keys: np.ndarray
    counts: np.ndarray
    labels: np.ndarray | None = None


class GlobalCounts(NamedTuple):
    """The corpus-wide count and minimum label (0 if the key occurs once) for each key in a ``KeyCounts``."""

    counts: np.ndarray
    labels: np.ndarray | None


CountFn = Callable[[pa.Table], KeyCounts]
FinalizeFn = Callable[[pa.Table, GlobalCounts], Iterable[Columns]]


@dataclass(frozen=True)
class Blocks:
    """Rows with a ``block`` id below ``n_blocks``. They are read twice, so they must be deterministic."""

    rows: DataFrame
    n_blocks: int

    @classmethod
    def deal(cls, df: DataFrame, n_bytes: int, partition_by: str) -> Blocks:
        """Hash-partition ``df``, which holds ``n_bytes`` of text, into blocks on the ``partition_by`` columns."""
        spark = df.sparkSession
        min_blocks = n_bytes / BLOCK_BYTES.read(spark)
        n_blocks = max(
            1,
            math.ceil(min_blocks),
            min(
                int(min_blocks * _MIN_BLOCK_DIVISOR),
                spark.sparkContext.defaultParallelism,
            ),
        )
        return cls(assign_blocks(df, n_blocks, partition_by), n_blocks)

    def join_counts(
        self, count_fn: CountFn, finalize_fn: FinalizeFn, schema: str
    ) -> DataFrame:
        """Count keys per block with ``count_fn``, then apply ``finalize_fn`` to each block and its global counts."""
        levels = ranges_per_level(self.n_blocks, FAN_OUT.read(self.rows.sparkSession))
        return _join_global_counts(
            self.rows, "block", levels, count_fn, finalize_fn, schema
        )


def ranges_per_level(n_blocks: int, fan_out: int) -> list[int]:
    """Return the number of key ranges per level, using the fewest levels that reach at least one range per block."""
    if fan_out < 2:
        raise ValueError(f"{FAN_OUT.key} must be at least 2")
    n_levels = next(n for n in count(1) if fan_out**n >= n_blocks)
    branching_factor = next(n for n in count(1) if n**n_levels >= n_blocks)
    return [branching_factor ** (level + 1) for level in range(n_levels)]


def assign_blocks(df: DataFrame, n_blocks: int, partition_by: str) -> DataFrame:
    """Add a deterministic ``block`` id below ``n_blocks`` by hashing the ``partition_by`` columns."""
    return df.withColumn(
        "block", expr(f"CAST(pmod(xxhash64({partition_by}), {n_blocks}) AS int)")
    )


class DistinctTexts:
    """A corpus deduplicated by text, so each group of exact duplicates is processed only once.

    * ``members``: ``doc_id``, ``digest`` (SHA-256) and ``n_bytes`` of every input row;
    * ``classes``: the minimum ``doc_id``, ``n_copies`` and ``n_bytes`` per ``digest``;
    * ``blocks``: ``doc_id``, ``digest`` and ``text`` of each group's canonical row.
    """

    def __init__(self, documents: DataFrame) -> None:
        texts = select_corpus_texts(documents).withColumn("digest", expr(TEXT_DIGEST))
        self.members = materialize(
            texts.selectExpr("doc_id", "digest", "octet_length(text) AS n_bytes"),
            "digests",
        )
        self.classes = aggregate(
            self.members,
            ["digest"],
            doc_id="min(doc_id)",
            n_copies="count(*)",
            n_bytes="max(n_bytes)",
        )
        # The partition key includes doc_id to avoid skew from duplicates. A co-located marker flags the canonical row.
        markers = self.classes.selectExpr("doc_id", "digest", "true AS chosen")
        n_bytes = self.members.agg(F.sum("n_bytes")).first()[0] or 0
        blocks = Blocks.deal(
            texts.unionByName(markers, allowMissingColumns=True),
            n_bytes,
            "doc_id, digest",
        )
        flagged = aggregate(
            blocks.rows.repartition("block"),
            ["block", "doc_id", "digest"],
            text="max(text)",
            chosen="max(chosen)",
        )
        self.blocks = Blocks(flagged.filter("chosen").drop("chosen"), blocks.n_blocks)


def _join_global_counts(
    df: DataFrame,
    key: str,
    levels: Sequence[int],
    count_fn: CountFn,
    finalize_fn: FinalizeFn,
    schema: str,
) -> DataFrame:
    """Aggregate partial counts through ``levels``, then apply ``finalize_fn`` to each group and its global counts."""
    (n_ranges, *remaining_levels), output_schema = levels, OutputSchema(
        df.sparkSession, schema
    )
    partial_counts = map_groups(
        df,
        key,
        lambda group: _partition_by_shard(
            group[key][0].as_py(), count_fn(group), n_ranges
        ),
        _KEY_COUNTS_SCHEMA,
    )
    if remaining_levels:
        totals = _join_global_counts(
            partial_counts,
            "shard",
            remaining_levels,
            lambda relay: _MergedCounts(relay).tally,
            _propagate_global_counts,
            _GLOBAL_COUNTS_SCHEMA,
        )
    else:
        totals = map_groups(
            partial_counts, "shard", _reduce_shard, _GLOBAL_COUNTS_SCHEMA
        )

    def finalize_group(group: pa.Table, group_totals: pa.Table) -> pa.Table:
        group_totals = group_totals.sort_by("shard")
        return output_schema.table(
            finalize_fn(
                group,
                GlobalCounts(
                    _decode_values(group_totals["counts"]),
                    _decode_values(group_totals["labels"]),
                ),
            )
        )

    return (
        df.groupBy(key)
        .cogroup(totals.groupBy("origin"))
        .applyInArrow(finalize_group, output_schema.fields)
    )


def _partition_by_shard(
    origin: int, key_counts: KeyCounts, n_ranges: int
) -> Iterator[Columns]:
    """Emit one row per key range. Each group of ``n_ranges`` consecutive origins shares one shard per range."""
    key_range = ((key_counts.keys >> 32) * np.uint64(n_ranges)) >> 32
    starts = run_starts(key_range)
    bounds = [*starts.tolist(), len(key_range)]
    deltas = np.diff(key_counts.keys, prepend=np.uint64(0))
    deltas[starts] = key_counts.keys[starts]
    yield {
        "origin": [origin] * len(starts),
        "shard": origin - origin % n_ranges + key_range[starts],
        "keys": _packed(deltas, bounds),
        "counts": _packed(key_counts.counts, bounds),
        "labels": _packed(key_counts.labels, bounds),
    }


class _MergedCounts:
    """Merges the partial counts received by a shard or relay into one ``KeyCounts``, exposed as ``tally``."""

    def __init__(self, rows: pa.Table) -> None:
        self._rows = rows
        keys, self._bounds = _decode_with_offsets(rows["keys"])
        keys = keys.view(np.uint64)
        for start, stop in pairwise(self._bounds):
            keys[start:stop].cumsum(out=keys[start:stop])
        order = np.argsort(keys)
        keys = keys[order]
        starts = run_starts(keys)
        self._entry = np.empty(len(keys), np.int32)
        self._entry[order] = np.repeat(
            np.arange(len(starts), dtype=np.int32), run_lengths(starts, len(keys))
        )
        keys = keys[starts]
        labels = _decode_values(rows["labels"])
        counts = np.add.reduceat(_decode_values(rows["counts"])[order], starts)
        self.tally = KeyCounts(
            keys,
            counts,
            None if labels is None else np.minimum.reduceat(labels[order], starts),
        )

    def answers(self, totals: GlobalCounts) -> Columns:
        """Map the global counts of the merged keys back to each input row's keys."""
        return {
            "origin": self._rows["origin"],
            "shard": self._rows["shard"],
            "counts": _packed(totals.counts[self._entry], self._bounds),
            "labels": _packed(
                None if totals.labels is None else totals.labels[self._entry],
                self._bounds,
            ),
        }


def _reduce_shard(shard: pa.Table) -> Iterator[Columns]:
    merged = _MergedCounts(shard)
    _, counts, labels = merged.tally
    yield merged.answers(
        GlobalCounts(
            counts, None if labels is None else np.where(counts > 1, labels, 0)
        )
    )


def _propagate_global_counts(
    relay: pa.Table, totals: GlobalCounts
) -> Iterator[Columns]:
    yield _MergedCounts(relay).answers(totals)


def _packed(values: np.ndarray | None, bounds: Sequence[int]) -> list[bytes | None]:
    """Compress each slice of 64-bit values by byte plane, so the high bytes of small values take almost no space."""
    if values is None:
        return [None] * (len(bounds) - 1)
    value_bytes = values.astype("<i8", copy=False).view(np.uint8).reshape(-1, 8)
    compressor = zstandard.ZstdCompressor(level=1)
    frames = []
    for start, stop in pairwise(bounds):
        planes = np.ascontiguousarray(value_bytes[start:stop].T)
        stream = compressor.compressobj(size=planes.size)
        compressed = [
            stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for plane in planes
        ]
        frames.append(b"".join([*compressed, stream.flush()]))
    return frames


def _decode_with_offsets(column: pa.ChunkedArray) -> tuple[np.ndarray, list[int]]:
    """Decode a compressed column into a flat array of values and its row offsets."""
    frames = column.to_pylist()
    decompress = zstandard.ZstdDecompressor().decompress
    bounds = lengths_to_offsets(
        [zstandard.frame_content_size(frame) // 8 for frame in frames]
    ).tolist()
    planes = np.empty((8, bounds[-1]), np.uint8)
    for frame, (start, stop) in zip(frames, pairwise(bounds)):
        planes[:, start:stop] = np.frombuffer(decompress(frame), np.uint8).reshape(
            8, -1
        )
    return np.stack(list(planes), axis=1).view("<i8").ravel(), bounds


def _decode_values(column: pa.ChunkedArray) -> np.ndarray | None:
    return None if column.null_count else _decode_with_offsets(column)[0]
