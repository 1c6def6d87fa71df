"""Brute-force reference implementations of the operators."""

from __future__ import annotations

import itertools
import math
import re
import struct
from collections import Counter
from collections.abc import Sequence
from pathlib import Path

from tokenizers import Tokenizer

from tests.llm.corpora import Document


def token_ids(
    tokenizer_file: Path, texts: Sequence[str | None], end_id: int
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def as_bytes(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        "[0-9a-zÀ-῿⁀-⿿぀-\U0010ffff]+", "".join(c.lower()[0] for c in text or "")
    )


def remove_repeated_spans(
    texts: Sequence[str | None], width: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + width]
        for data in encoded
        for start in range(len(data) - width + 1)
    )
    results = []
    for data in encoded:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if counts[data[start : start + width]] > 1:
                removal_mask[start : start + width] = b"\x01" * width
        spans = [match.span() for match in re.finditer(b"\x01+", removal_mask)]
        results.append(
            (
                spans,
                bytes(byte for byte, removed in zip(data, removal_mask) if not removed),
            )
        )
    return results


def jaccard_components(
    rows: Sequence[Document], threshold_percent: int = 80, n: int = 5
) -> list[tuple[int, int, int]]:
    rows = [row for row in rows if row[0] is not None]
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(words[start : start + n])
                for start in range(max(len(words) - n + 1, bool(words)))
            }
        )
    component_by_id = {doc_id: doc_id for doc_id, _ in rows}
    for ((left_id, _), left), ((right_id, _), right) in itertools.combinations(
        zip(rows, shingle_sets), 2
    ):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        ):
            low, high = sorted([component_by_id[left_id], component_by_id[right_id]])
            component_by_id = {
                doc_id: low if label == high else label
                for doc_id, label in component_by_id.items()
            }
    return [
        (doc_id, len(shingles), component_by_id[doc_id])
        for (doc_id, _), shingles in zip(rows, shingle_sets)
    ]


def tiles(item: Sequence, text: Sequence, min_match: int) -> list[tuple[int, int, int]]:
    item, text, matches = list(item), list(text), []

    def get_match_length(i: int, j: int) -> int:
        pairs = zip(item[i:], text[j : j + len(item)])
        return sum(
            1
            for _ in itertools.takewhile(
                lambda pair: pair[0] is not None and pair[0] == pair[1], pairs
            )
        )

    while True:
        starts = (
            (i, j)
            for i, item_word in enumerate(item)
            for j, text_word in enumerate(text)
            if item_word == text_word
        )
        i, j = max(starts, key=lambda start: get_match_length(*start), default=(0, 0))
        length = get_match_length(i, j)
        if length < min_match:
            return matches
        item[i : i + length] = text[j : j + length] = [None] * length
        matches.append((i, j, length))


def backoff_scores(
    texts: Sequence[str | None], training_mask: Sequence[bool], order: int
) -> list[tuple[int, int, float]]:
    """Return the word count, backoff count and log10 score for each text."""
    tokenized = [tuple(tokenize_words(text)) for text in texts]
    counts_per_doc = [
        Counter(
            words[start : start + n]
            for n in range(order + 1)
            for start in range(len(words) - max(n, 1) + 1)
            if is_training
        )
        for words, is_training in zip(tokenized, training_mask)
    ]
    corpus_counts = Counter()
    for ngram_counts in counts_per_doc:
        corpus_counts.update(ngram_counts)
    results = []
    for words, doc_counts in zip(tokenized, counts_per_doc):
        log_score, n_backoffs = 0.0, 0
        for position in range(len(words)):
            ngram = words[max(position + 1 - order, 0) : position + 1]
            while len(ngram) > 1 and corpus_counts[ngram] == doc_counts[ngram]:
                ngram, n_backoffs = ngram[1:], n_backoffs + 1
            context_count = (
                corpus_counts[ngram[:-1]] - doc_counts[ngram[:-1]] + (len(ngram) == 1)
            )
            log_score += math.log10(
                max(corpus_counts[ngram] - doc_counts[ngram], 1) / context_count
            )
        results.append(
            (len(words), n_backoffs, log_score + n_backoffs * math.log10(0.4))
        )
    return results
