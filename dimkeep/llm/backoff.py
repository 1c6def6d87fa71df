"""Language model scoring with Stupid Backoff (Brants, Popat, Xu, Och and Dean, EMNLP 2007).

Each document is exploded into n-grams. Their corpus-wide counts are hash-partitioned and joined back
to the n-grams (see :mod:`dimkeep.llm.blocks`), and the resulting log scores are summed per
document. No n-gram is pruned, and no part of the model is broadcast or collected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, octet_length

from dimkeep.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    run_lengths,
    is_run_start,
)
from dimkeep.llm.blocks import Blocks, KeyCounts, GlobalCounts
from dimkeep.llm.runtime import (
    Columns,
    select_corpus_texts,
    map_texts,
    iter_text_slices,
)
from dimkeep.llm.words import Words, hash_ngrams

# Key of the empty n-gram, whose count is the total word count. It sorts first because all other keys are odd.
_EMPTY_NGRAM = np.zeros(1, np.uint64)


def score_documents(
    documents: DataFrame, order: int = 3, penalty: float = 0.4, counted: str = "true"
) -> DataFrame:
    """Score each row, returning ``doc_id``, ``n_words``, ``n_backoffs``, ``log10_score`` and ``perplexity``.

    A word's score is ``count(n-gram) / count(context)`` for the longest observed n-gram of at most
    ``order`` words that ends with it, multiplied by ``penalty`` for each backoff from the longest n-gram
    available in the document. A unigram scores ``max(count, 1) / (total words + 1)``. Words are
    lowercased alphanumeric runs, and n-grams are identified by 63-bit hashes.

    Counts are leave-one-out: they cover all *other* rows matching the SQL predicate ``counted``, since
    a document scored against its own counts would never back off. Duplicate texts and rows therefore
    inflate each other's scores. A null, empty or wordless text has a ``log10_score`` of 0 and a null
    ``perplexity``. Ids are passed through, including nulls; other columns are ignored; empty input
    returns no rows.
    """
    if order < 1 or not 0 < penalty <= 1:
        raise ValueError("order must be at least 1, and penalty above 0 and at most 1")
    texts = select_corpus_texts(documents, f"coalesce({counted}, false) AS counted")
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    compressed = map_texts(
        texts, _compress, "doc_id bigint, counted boolean, compressed binary"
    )
    scores = Blocks.deal(compressed, n_bytes, "doc_id, compressed").join_counts(
        partial(_count_ngrams, order=order),
        partial(_sum_scores, order=order, penalty=penalty),
        "doc_id bigint, n_words bigint, n_backoffs bigint, log10_score double",
    )
    return scores.withColumn(
        "perplexity", expr("pow(10, -try_divide(log10_score, n_words))")
    )


def _compress(rows: pa.RecordBatch) -> Columns:
    """Compress texts with zstd: they share disk with their n-grams, and the shuffle codec compresses prose poorly."""
    compress = zstandard.ZstdCompressor(level=1).compress
    compressed = [
        compress(text) for text in rows["text"].cast(pa.large_binary()).to_pylist()
    ]
    return {
        "doc_id": rows["doc_id"],
        "counted": rows["counted"],
        "compressed": compressed,
    }


def _extract_ngrams(
    block: pa.Table, order: int
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Return each word's row index and, for n from 1 to ``order``, the n-gram keys and last-word indices."""
    texts = map(
        zstandard.ZstdDecompressor().decompress, block["compressed"].to_pylist()
    )
    texts = pa.table({"text": pa.array(texts, pa.large_string())})
    tokenized = (Words.alphanumeric(batch["text"]) for batch in iter_text_slices(texts))
    hashes, lengths = map(
        np.concatenate,
        zip(*((words.hashes(), np.diff(words.offsets)) for words in tokenized)),
    )
    offsets, ngrams = lengths_to_offsets(lengths), []
    for n in range(1, order + 1):
        keys, starts = hash_ngrams(hashes, offsets, n)
        ngrams.append((keys | 1, (starts + n - 1).astype(np.int32)))
    return offsets_to_row_indices(offsets).astype(np.int32), ngrams


def _count_ngrams(block: pa.Table, order: int) -> KeyCounts:
    row_indices, ngrams = _extract_ngrams(block, order)
    counted = np.asarray(block["counted"])[row_indices]
    keys, counts = np.unique(
        np.concatenate([_EMPTY_NGRAM, *(keys for keys, _ in ngrams)]),
        return_counts=True,
    )
    excluded, n_excluded = np.unique(
        np.concatenate([keys[~counted[ends]] for keys, ends in ngrams]),
        return_counts=True,
    )
    counts[np.searchsorted(keys, excluded)] -= n_excluded
    counts[0] = counted.sum()
    return KeyCounts(keys, counts)


def _sum_scores(
    block: pa.Table, totals: GlobalCounts, order: int, penalty: float
) -> Iterator[Columns]:
    row_indices, ngrams = _extract_ngrams(block, order)
    counted = np.asarray(block["counted"])
    n_words = np.bincount(row_indices, minlength=block.num_rows)
    vocab = np.sort(np.concatenate([_EMPTY_NGRAM, *(keys for keys, _ in ngrams)]))
    vocab = vocab[is_run_start(vocab)]

    context_counts = (totals.counts[0] - n_words * counted + 1)[row_indices]
    scores = 1 / context_counts
    n_backoffs = np.zeros(len(row_indices), np.int16)
    for n, (keys, ends) in enumerate(ngrams, start=1):
        corpus_counts, doc_counts = _lookup_counts(
            keys, row_indices[ends], vocab, totals.counts
        )
        counts = np.zeros(len(row_indices), np.int64)
        counts[ends] = corpus_counts - doc_counts * counted[row_indices[ends]]
        # An observed n-gram's context and suffix were also observed, so the longest match sets the final score.
        np.divide(counts, context_counts, out=scores, where=counts > 0)
        if n > 1:
            n_backoffs[ends] += counts[ends] == 0
        context_counts = np.roll(counts, 1)

    log_scores = np.log10(scores) + n_backoffs * math.log10(penalty)
    yield {
        "doc_id": block["doc_id"],
        "n_words": n_words,
        "n_backoffs": np.bincount(row_indices, n_backoffs, block.num_rows).astype(
            np.int64
        ),
        "log10_score": np.bincount(row_indices, log_scores, block.num_rows),
    }


def _lookup_counts(
    keys: np.ndarray, rows: np.ndarray, vocab: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the corpus-wide count and the within-document count for each key occurrence."""
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    sorted_pairs = np.sort(inverse << 32 | np.arange(len(keys)))
    positions = sorted_pairs & 0xFFFFFFFF
    starts = np.flatnonzero(
        is_run_start(sorted_pairs >> 32) | is_run_start(rows[positions])
    )
    lengths = run_lengths(starts, len(keys))
    doc_counts = np.empty(len(keys), np.int32)
    doc_counts[positions] = np.repeat(lengths, lengths)
    return counts[np.searchsorted(vocab, unique_keys)][inverse], doc_counts
