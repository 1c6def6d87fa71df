"""Per-worker cache of token ids by word, with vectorized lookups over a column of words."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from dimkeep.llm.arrays import build_binary_column, mix64

# Words of up to this many bytes are used directly as keys, padded with 0xFF, which never occurs in UTF-8.
# Longer words get an all-padding key and always miss the cache.
_KEY_BYTES = 32
_KEY_PADDING = np.frombuffer(
    b"".join(
        bytes(length).ljust(_KEY_BYTES, b"\xff")
        for length in [*range(_KEY_BYTES + 1), 0]
    ),
    np.uint64,
).reshape(-1, _KEY_BYTES // 8)
_HASH_MULTIPLIERS = mix64(np.arange(1, _KEY_BYTES // 8 + 1, dtype=np.uint64)) | 1

_IDS_PER_WORD = 8


class WordTable:
    """A linear-probing hash table that compares full keys, so collisions never cause false hits.

    ``encode`` computes the token ids for cache misses. The table is cleared once it holds ``capacity``
    words or eight times as many ids. The default capacity uses at most about 80 MB.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], Iterable[list[int]]],
        capacity: int = 1 << 20,
    ) -> None:
        self._encode, self._capacity = encode, capacity
        self._slot_bits = (2 * capacity - 1).bit_length()
        self._clear()

    def ids_of(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Return a binary column with each word's uint32 token ids. Words must be non-empty UTF-8."""
        if (
            len(self._offsets) > self._capacity
            or len(self._ids) > _IDS_PER_WORD * self._capacity
        ):
            self._clear()
        keys = _build_keys(data, offsets)
        entries = self._find(keys)
        miss_indices = np.flatnonzero(entries == 0)
        new_words = (
            build_binary_column(data, offsets).take(miss_indices).dictionary_encode()
        )
        dict_indices = np.asarray(new_words.indices)
        distinct_indices = np.empty(len(new_words.dictionary), np.int64)
        distinct_indices[dict_indices] = miss_indices
        entries[miss_indices] = self._add(
            new_words.dictionary.cast(pa.large_string()), keys[distinct_indices]
        )[dict_indices]
        return build_binary_column(
            np.frombuffer(self._ids, np.uint32), np.frombuffer(self._offsets, np.int64)
        ).take(entries)

    def _clear(self) -> None:
        # Entry 0 is the sentinel for an empty slot.
        self._slots = np.zeros(1 << self._slot_bits, np.int32)
        self._keys, self._ids, self._offsets = (
            bytearray(_KEY_PADDING[0]),
            array("I"),
            array("q", [0, 0]),
        )

    def _find(self, keys: np.ndarray) -> np.ndarray:
        stored_keys = np.frombuffer(self._keys, np.uint64).reshape(-1, keys.shape[1])
        slots = self._home(keys)
        entries = self._slots.take(slots)
        pending = np.flatnonzero(
            _keys_differ(stored_keys.take(entries, axis=0), keys) & (entries > 0)
        )
        while len(pending):
            slots[pending] += 1
            entries[pending] = probed = self._slots.take(slots[pending], mode="wrap")
            pending = pending[
                _keys_differ(
                    stored_keys.take(probed, axis=0), keys.take(pending, axis=0)
                )
                & (probed > 0)
            ]
        return entries

    def _add(self, words: pa.Array, keys: np.ndarray) -> np.ndarray:
        entries = np.arange(len(words)) + len(self._offsets) - 1
        self._keys += keys.tobytes()
        for token_ids in self._encode(words.to_numpy(zero_copy_only=False).tolist()):
            self._ids.fromlist(token_ids)
            self._offsets.append(len(self._ids))
        is_cacheable = (keys[:, 0] != _KEY_PADDING[0, 0]) & (entries <= self._capacity)
        pending = entries[is_cacheable]
        slots = self._home(keys[is_cacheable])
        while len(pending):
            is_empty = self._slots[slots] == 0
            self._slots[slots[is_empty]] = pending[is_empty]
            is_collision = self._slots[slots] != pending
            pending = pending[is_collision]
            slots = (slots[is_collision] + 1) % len(self._slots)
        return entries

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (mix64(keys @ _HASH_MULTIPLIERS) >> (64 - self._slot_bits)).view(
            np.int64
        )


def _build_keys(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(_KEY_BYTES, np.uint8)])
    sliding_windows = np.ndarray(len(data) + 1, f"V{_KEY_BYTES}", padded, strides=(1,))
    keys = (
        sliding_windows[offsets[:-1]].view(np.uint64).reshape(-1, _KEY_PADDING.shape[1])
    )
    keys |= _KEY_PADDING.take(np.diff(offsets), axis=0, mode="clip")
    return keys


def _keys_differ(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left != right).view(np.uint32)[:, 0] != 0
