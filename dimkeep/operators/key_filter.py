"""A blocked Bloom filter stored as a table (Putze, Sanders and Singler, WEA 2007).

A key hashes to one block and sets eight of its 256 bits. Each block is a row, so the filter is
built with an aggregation and probed with a join, and never needs to fit on a single machine.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from dimkeep.operators.grouping import aggregate

# At 40 bytes per block, this gives 2.9 bytes per key and a false positive rate of about 1 in 1,200.
KEYS_PER_BLOCK = 14
_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")


def build_key_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter over the keys in ``df``. It can be saved and read back like any table."""
    n_blocks = max(math.ceil(df.count() / KEYS_PER_BLOCK), 1)
    word_aggs = {word: f"bit_or({mask})" for word, mask in _bit_masks_sql(key).items()}
    blocks = aggregate(df, [f"{_block_index_sql(key, n_blocks)} AS block"], **word_aggs)
    return blocks.selectExpr("*", f"{n_blocks}L AS n_blocks")


def probe_key_filter(
    df: DataFrame, key: str, key_filter: DataFrame, name: str
) -> DataFrame:
    """Add a boolean column ``name`` that is true for every key in the filter, with rare false positives.

    The key must have the same data type as when the filter was built.
    """
    first_block = key_filter.select("n_blocks").first()
    n_blocks = first_block.n_blocks if first_block else 1
    all_bits_set = " AND ".join(
        f"({mask}) & ~{word} = 0" for word, mask in _bit_masks_sql(key).items()
    )
    probe_df = df.selectExpr("*", f"{_block_index_sql(key, n_blocks)} AS block")
    return probe_df.join(key_filter, "block", "left").selectExpr(
        *df.columns, f"coalesce({all_bits_set}, false) AS {name}"
    )


def _block_index_sql(key: str, n_blocks: int) -> str:
    return f"pmod(xxhash64({key}), {n_blocks})"


def _bit_masks_sql(key: str) -> dict[str, str]:
    """Return SQL for a two-bit mask per word. Each bit position comes from six bits of a second hash."""
    bit_exprs = [
        f"shiftleft(1L, CAST(shiftright(xxhash64({key}, 1), {6 * i}) & 63 AS int))"
        for i in range(2 * len(_WORD_COLUMNS))
    ]
    return {
        word: f"{bit_a} | {bit_b}"
        for word, bit_a, bit_b in zip(_WORD_COLUMNS, bit_exprs[::2], bit_exprs[1::2])
    }
