"""Compute exact SentencePiece token counts without tokenizing the full corpus.

Normalised text is split into *pre-tokens* between any two characters that are never adjacent in a
vocabulary piece. No token can span such a boundary, so a text's token count is the sum of its
pre-tokens' counts. Pieces are counted once per distinct pre-token, joined to each document's
pre-token frequencies and summed. Per-document token ids are never generated.

The join is split in two to avoid skew. Counts for the most frequent pre-tokens (the hot keys) are
broadcast as a size-bounded lookup table. The remaining pre-tokens go through a regular shuffle join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, monotonically_increasing_id
from sentencepiece import SentencePieceProcessor

from dimkeep.llm.arrays import (
    build_binary_column,
    unpack_binary_column,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from dimkeep.llm.runtime import (
    Columns,
    VocabularyFile,
    select_corpus_texts,
    map_partitions,
    map_texts,
)
from dimkeep.operators.grouping import aggregate
from dimkeep.sources.scratch import materialize

# Appending these protobuf fields to a serialized model disables its normaliser: no character map,
# no dummy prefix and no removal of extra whitespace.
_NO_NORMALISER = b"\x1a\x06\x12\x00\x18\x00\x20\x00"

_MAX_COMMON_PRE_TOKEN_LENGTH = 32


def count_tokens(
    documents: DataFrame,
    model_file: str,
    max_broadcast_entries: int = 250_000,
    sample_size: int = 10_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row.

    ``n_tokens`` equals the length of ``SentencePieceProcessor.encode(text)``. The model must have byte
    fallback enabled. At most ``max_broadcast_entries`` pre-tokens of up to 32 bytes are broadcast. They
    are selected from about ``sample_size`` documents; sampling affects performance but not the counts.

    Null text is treated as empty and has zero tokens. Texts are never truncated. Each input row
    produces one output row, even if its id is null or duplicated. Other columns are ignored, and
    empty input returns no rows.
    """
    texts = select_corpus_texts(documents)
    vocabulary = VocabularyFile(documents.sparkSession, model_file)
    sample = texts.sample(min(1.0, sample_size / max(texts.count(), 1)), seed=0)
    partial_counts = map_texts(
        texts,
        partial(
            _join_common,
            vocabulary=vocabulary,
            common=_broadcast_common_counts(sample, vocabulary, max_broadcast_entries),
        ),
        "doc_id bigint, n_bytes bigint, n_tokens bigint, rare array<struct<pre_token: string, frequency: int>>",
    )
    partial_counts = materialize(
        partial_counts.withColumn("serial", monotonically_increasing_id()), "pre-tokens"
    )

    rare_pre_tokens = partial_counts.selectExpr("serial", "inline(rare)")
    piece_counts = materialize(
        _count_pieces(rare_pre_tokens.select("pre_token").distinct(), vocabulary),
        "piece-counts",
    )
    rare_totals = aggregate(
        rare_pre_tokens.join(piece_counts, "pre_token"),
        ["serial"],
        n_rare="sum(CAST(frequency AS bigint) * n_pieces)",
    )
    joined = partial_counts.join(rare_totals, "serial", "left")
    return joined.selectExpr(
        "doc_id", "n_bytes", "n_tokens + coalesce(n_rare, 0) AS n_tokens"
    )


class PieceModel:
    """SentencePiece wrapper that separates normalisation, pre-tokenization and piece counting."""

    def __init__(self, model_proto: bytes) -> None:
        self._whole = SentencePieceProcessor(model_proto=model_proto)
        self._bare = SentencePieceProcessor(model_proto=model_proto + _NO_NORMALISER)
        piece_ids = range(self._whole.get_piece_size())
        pieces = [
            self._whole.id_to_piece(piece_id)
            for piece_id in piece_ids
            if not self._whole.is_byte(piece_id)
        ]
        if len(pieces) == len(piece_ids):
            raise ValueError(
                "the model has no byte fallback, so an unknown token could span pre-tokens"
            )
        data, offsets = unpack_binary_column(pa.array(pieces))
        is_last_byte = np.zeros(len(data), bool)
        is_last_byte[offsets[1:] - 1] = True
        self._may_cut = np.arange(1 << 16) & 0xC0 != 0x80
        self._may_cut[_byte_pairs(data)[~is_last_byte[:-1]]] = False

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the dictionary-encoded pre-tokens of all texts and the per-text offsets."""
        normalised = [self._whole.normalize(text) for text in texts.to_pylist()]
        data, offsets = unpack_binary_column(pa.array(normalised, pa.large_string()))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut.take(_byte_pairs(data))
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return build_binary_column(
            data, boundaries
        ).dictionary_encode(), np.searchsorted(boundaries, offsets)

    def count_pieces(self, pre_tokens: list[str]) -> list[int]:
        return list(map(len, self._bare.encode(pre_tokens, num_threads=1)))


@lru_cache(maxsize=1)
def _load_model(vocabulary: VocabularyFile) -> PieceModel:
    return PieceModel(vocabulary.read())


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _count_pieces(pre_tokens: DataFrame, vocabulary: VocabularyFile) -> DataFrame:
    def count_partition_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            n_pieces = _load_model(vocabulary).count_pieces(
                batch["pre_token"].to_pylist()
            )
            yield {"pre_token": batch["pre_token"], "n_pieces": n_pieces}

    return map_partitions(
        pre_tokens, count_partition_pieces, "pre_token string, n_pieces int"
    )


def _broadcast_common_counts(
    sample: DataFrame, vocabulary: VocabularyFile, max_entries: int
) -> Broadcast:
    def count_frequencies(rows: pa.RecordBatch) -> Columns:
        pre_tokens, _ = _load_model(vocabulary).pre_tokens(rows["text"])
        return {
            "pre_token": pre_tokens.dictionary,
            "frequency": np.bincount(pre_tokens.indices),
        }

    frequencies = map_texts(
        sample, count_frequencies, "pre_token string, frequency bigint"
    )
    candidates = frequencies.filter(
        f"octet_length(pre_token) <= {_MAX_COMMON_PRE_TOKEN_LENGTH}"
    )
    common = (
        aggregate(candidates, ["pre_token"], frequency="sum(frequency)")
        .orderBy(desc("frequency"))
        .limit(max_entries)
    )
    counts = _count_pieces(common, vocabulary).toArrow()
    piece_count_lookup = dict(
        zip(
            counts["pre_token"].cast(pa.binary()).to_pylist(),
            counts["n_pieces"].to_pylist(),
        )
    )
    return sample.sparkSession.sparkContext.broadcast(piece_count_lookup)


def _join_common(
    rows: pa.RecordBatch, vocabulary: VocabularyFile, common: Broadcast
) -> Columns:
    """Sum the piece counts of each text's common pre-tokens and list the rare ones with their frequencies."""
    pre_tokens, offsets = _load_model(vocabulary).pre_tokens(rows["text"])
    packed_keys, frequency = np.unique(
        offsets_to_row_indices(offsets) << 32 | pre_tokens.indices.to_numpy(),
        return_counts=True,
    )
    row_indices = packed_keys >> 32
    dict_indices = packed_keys & 0xFFFFFFFF
    distinct = pre_tokens.dictionary.to_numpy(zero_copy_only=False)
    n_pieces = np.fromiter(
        map(common.value.get, distinct, repeat(0)), np.int64, len(distinct)
    )[dict_indices]
    is_rare = n_pieces == 0
    fields = {
        "pre_token": pre_tokens.dictionary.take(dict_indices[is_rare]),
        "frequency": frequency[is_rare],
    }
    rare_structs = pa.record_batch(fields).to_struct_array()
    return {
        "doc_id": rows["doc_id"],
        "n_bytes": np.diff(unpack_binary_column(rows["text"])[1]),
        "n_tokens": np.bincount(
            row_indices, frequency * n_pieces, rows.num_rows
        ).astype(np.int64),
        "rare": pa.ListArray.from_arrays(
            lengths_to_offsets(
                np.bincount(row_indices[is_rare], minlength=rows.num_rows)
            ),
            rare_structs,
        ),
    }
