"""Tokenize a text column and compute 64-bit hashes of its words and n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dimkeep.llm.arrays import (
    GOLDEN_GAMMA,
    unpack_binary_column,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

_NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_ALPHANUMERIC = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Words stored as byte spans of ``data``. Text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Words:
        """Lowercase ASCII letters and tokenize on ASCII whitespace."""
        data, offsets = _to_space_terminated_bytes(pc.ascii_lower(texts))
        return cls._runs(
            data, offsets, np.frombuffer(data.tobytes().translate(_NOT_SPACE), bool)
        )

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> Words:
        """Apply Unicode lowercasing and tokenize on whitespace and punctuation."""
        data, offsets = _to_space_terminated_bytes(pc.utf8_lower(texts))
        word_mask = np.frombuffer(bytearray(data).translate(_ALPHANUMERIC), bool)
        # Treat U+0080 to U+00BF, U+2000 to U+203F and U+3000 to U+303F as non-ASCII punctuation.
        latin_idx = np.flatnonzero(data == 0xC2)
        general_idx = np.flatnonzero(data | 1 == 0xE3)
        general_idx = general_idx[data[general_idx + 1] == 0x80]
        word_mask[
            np.concatenate(
                [
                    latin_idx,
                    latin_idx + 1,
                    general_idx,
                    general_idx + 1,
                    general_idx + 2,
                ]
            )
        ] = False
        return cls._runs(data, offsets, word_mask)

    @classmethod
    def _runs(
        cls, data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
    ) -> Words:
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts = np.ascontiguousarray(boundaries[::2])
        return cls(
            data, starts, boundaries[1::2] - starts, np.searchsorted(starts, offsets)
        )

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.lengths)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each full span, reading it in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = mix64(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        n_extra_chunks = (lengths[long_spans] - 1) // 8
        span_idx = np.repeat(long_spans, n_extra_chunks)
        byte_offsets = concat_ranges(1, n_extra_chunks) * 8
        chunks = (
            uint64_view[starts[span_idx] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - byte_offsets, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(chunks + byte_offsets.astype(np.uint64) * GOLDEN_GAMMA),
            lengths_to_offsets(n_extra_chunks)[:-1],
        )
    return mix64(hashes)


def hash_ngrams(
    word_hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and starting word index of each n-gram. N-grams never cross text boundaries."""
    start_indices = concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - n + 1, 0))
    ngram_count = max(len(word_hashes) - n + 1, 0)
    ngram_hashes = word_hashes[:ngram_count].copy()
    for step in range(1, n):
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes += word_hashes[step : step + ngram_count]
    return ngram_hashes[start_indices], start_indices


def _to_space_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return unpack_binary_column(
        pc.binary_join_element_wise(
            texts, pa.scalar("", texts.type), pa.scalar(" ", texts.type)
        )
    )
