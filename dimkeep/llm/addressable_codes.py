"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length codes with random access.

Each integer is split into chunks, least significant bits first. Level 0 stores the first chunk of every
value, level 1 the second chunk of values that need one, and so on. A continuation bitmap marks the
entries that have another chunk. An entry's index in the next level is its *rank*: the number of set
bits before it. A rank directory stores the rank of every 512th bit, so any value can be decoded with
a few small reads.

Binary layout (all integers are little-endian)::

    uint64            number of levels
    uint64[2] each    per level: chunk width in bits, number of entries
    per level         chunks, then (except for the last level) the bitmap and rank directory (uint32)
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Most BPE token ids fit in 12 bits, and nearly all fit in 16.
CHUNK_BITS = (8, 4, 4, 8, 8)

_RANK_STEP = 512


class _BitPacker:
    """Incrementally packs 1-, 2-, 4- or 8-bit values into bytes."""

    def __init__(self, bits: int) -> None:
        self.bits, self.n_values = bits, 0
        self._packed: list[np.ndarray] = []
        self._waiting = np.empty(0, np.uint8)

    def extend(self, values: np.ndarray) -> None:
        self.n_values += len(values)
        values = np.concatenate([self._waiting, values])
        n_aligned = len(values) - len(values) % 8
        self._packed.append(self._pack(values[:n_aligned]))
        self._waiting = values[n_aligned:].copy()

    def finish(self) -> np.ndarray:
        tail = self._pack(np.pad(self._waiting, (0, 8 - len(self._waiting))))
        return np.concatenate([*self._packed, tail])[
            : _packed_size(self.n_values, self.bits)
        ]

    def _pack(self, values: np.ndarray) -> np.ndarray:
        if self.bits == 1:
            return np.packbits(values, bitorder="little")
        per_byte = 8 // self.bits
        return sum(
            values[slot::per_byte] << (slot * self.bits) for slot in range(per_byte)
        )


class CodeWriter:
    """Encodes unsigned 32-bit integers, keeping only the encoded data in memory."""

    def __init__(self, chunk_bits: Sequence[int] = CHUNK_BITS) -> None:
        if sum(chunk_bits) < 32 or not set(chunk_bits) <= {1, 2, 4, 8}:
            raise ValueError("chunks must have 1, 2, 4 or 8 bits each, and 32 in all")
        self._levels = [(_BitPacker(bits), _BitPacker(1)) for bits in chunk_bits]

    def __len__(self) -> int:
        return self._levels[0][0].n_values

    def extend(self, values: np.ndarray) -> None:
        for chunks, bitmap in self._levels:
            chunks.extend(values.astype(np.uint8) & ((1 << chunks.bits) - 1))
            values = values >> chunks.bits
            has_next_chunk = values > 0
            bitmap.extend(has_next_chunk.view(np.uint8))
            values = values.compress(has_next_chunk)

    def sections(self) -> Iterator[bytes]:
        """Yield the serialized sections in layout order."""
        levels = [level for level in self._levels if level[0].n_values] or self._levels[
            :1
        ]
        sizes = [
            size for chunks, _ in levels for size in (chunks.bits, chunks.n_values)
        ]
        yield np.array([len(levels), *sizes], "<u8").tobytes()
        for chunks, bitmap in levels[:-1]:
            flags = bitmap.finish()
            set_bits = np.add.reduceat(
                np.bitwise_count(flags),
                np.arange(0, len(flags), _RANK_STEP // 8),
                dtype="<u4",
            )
            yield chunks.finish().tobytes()
            yield flags.tobytes()
            yield (np.cumsum(set_bits) - set_bits).astype("<u4").tobytes()
        yield levels[-1][0].finish().tobytes()


class _Level(NamedTuple):
    bits: int
    chunks_at: int
    bitmap_at: int
    directory_at: int


class CodeReader:
    """Reads any range of values through ``read_at(n_bytes, position)`` without decoding the rest."""

    def __init__(self, read_at: Callable[[int, int], bytes], position: int = 0) -> None:
        self._read_at, self._levels = read_at, []
        n_levels = int.from_bytes(read_at(8, position), "little")
        sizes = (
            np.frombuffer(read_at(16 * n_levels, position + 8), "<u8")
            .reshape(-1, 2)
            .tolist()
        )
        self._n_numbers = sizes[0][1]
        position = position + 8 + 16 * n_levels
        for bits, n_entries in sizes:
            bitmap_at = position + _packed_size(n_entries, bits)
            self._levels.append(
                _Level(
                    bits, position, bitmap_at, bitmap_at + _packed_size(n_entries, 1)
                )
            )
            position = self._levels[-1].directory_at + 4 * -(-n_entries // _RANK_STEP)

    def __len__(self) -> int:
        return self._n_numbers

    def __getitem__(self, index: int) -> int:
        return int(self.read(index, 1)[0])

    def read(self, start: int, count: int) -> np.ndarray:
        if start < 0 or count < 0 or start + count > self._n_numbers:
            raise IndexError(f"{count} numbers from {start} on, of {self._n_numbers}")
        return self._read_from(0, start, count)

    def _read_from(self, depth: int, start: int, count: int) -> np.ndarray:
        level = self._levels[depth]
        values = self._unpack(level.chunks_at, level.bits, start, count).astype(
            np.uint32
        )
        if depth + 1 < len(self._levels):
            continued = np.flatnonzero(
                self._unpack(level.bitmap_at, 1, start, count).view(bool)
            )
            if len(continued):
                values[continued] |= (
                    self._read_from(depth + 1, self._rank(level, start), len(continued))
                    << level.bits
                )
        return values

    def _rank(self, level: _Level, index: int) -> int:
        rank_block, bit_offset = divmod(index, _RANK_STEP)
        base_rank = int.from_bytes(
            self._read_at(4, level.directory_at + 4 * rank_block), "little"
        )
        return base_rank + int(
            self._unpack(level.bitmap_at, 1, index - bit_offset, bit_offset).sum()
        )

    def _unpack(self, position: int, bits: int, start: int, count: int) -> np.ndarray:
        byte_offset, n_skipped = divmod(start, 8 // bits)
        packed = np.frombuffer(
            self._read_at(
                _packed_size(n_skipped + count, bits), position + byte_offset
            ),
            np.uint8,
        )
        if bits == 1:
            return np.unpackbits(packed, bitorder="little")[
                n_skipped : n_skipped + count
            ]
        values = np.stack(
            [(packed >> shift) & ((1 << bits) - 1) for shift in range(0, 8, bits)],
            axis=1,
        )
        return values.ravel()[n_skipped : n_skipped + count]


def _packed_size(n_values: int, bits: int) -> int:
    return (n_values * bits + 7) // 8
