"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Moderation yields confirmed toxic documents but very few confirmed clean ones, so training uses no
negative labels; see :mod:`dimkeep.llm.pu_learning`. Features are length-normalised frequencies (rates)
of words and of their prefixes, which capture inflected forms. Scores depend only on the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, desc, expr, lit, xxhash64

from dimkeep.llm.arrays import (
    build_list_column,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    is_run_start,
    unpack_list_column,
)
from dimkeep.llm.pu_learning import SparseRows, fit_linear, sigmoid
from dimkeep.llm.runtime import (
    Columns,
    select_corpus_texts,
    map_partitions,
    map_texts,
    apply_text_udf,
    iter_text_slices,
)
from dimkeep.llm.words import Words, hash_spans
from dimkeep.operators.grouping import aggregate
from dimkeep.sources.scratch import materialize

_FEATURE_BITS = 23
_SHORTEST_STEM, _LONGEST_STEM = 3, 10

# Minimum log-likelihood ratio for feature selection. A feature must also occur in more than twice
# as many toxic documents as expected by chance.
_MIN_FEATURE_SCORE = 8.0

# Rates are counts scaled to a typical document length. Lengths are smoothed so that a single word
# cannot dominate a very short text.
_TYPICAL_WORDS, _PADDING_WORDS = 120, 20

# L1 penalty, relative to the weight of one positive example in the empirical risk.
_L1_PENALTY = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model over hashed ``features``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, documents: DataFrame) -> Column:
        """Return a column with the probability (0 to 1) that each document's full ``text`` is toxic.

        Text that is null, empty or has no words gets the minimum score. Identical texts get the same score.
        """
        return apply_text_udf(documents, self._scores, "double")

    def _scores(self, texts: pa.Array) -> np.ndarray:
        words = _WordFeatures(texts)
        column_indices = pd.Index(self.features).get_indexer(words.features)
        word_weights = np.bincount(
            offsets_to_row_indices(words.feature_offsets),
            np.append(self.weights, 0)[column_indices],
        )
        weight_sums = np.bincount(words.row, word_weights[words.entry], len(texts))
        return sigmoid(weight_sums * words.rate_of_one + self.bias)


def train_toxicity(
    documents: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    max_toxic: int = 4_000,
    max_unlabelled: int = 16_000,
    max_features: int = 1_000,
) -> ToxicityModel:
    """Train a toxicity model from confirmed toxic documents and a class prior.

    ``toxic_ids`` holds the ``doc_id`` of each confirmed document, and ``prior`` is the fraction of all
    documents that are toxic. At most ``max_toxic`` confirmed documents and ``max_unlabelled`` documents
    from the whole corpus are sampled by id hash. Texts are not truncated, and only their values for at
    most ``max_features`` features are collected to the driver.

    Rows with a null id are excluded, and duplicate ids are deduplicated with ``max(text)``. Null text
    is treated as empty, and other columns are ignored. If no row is confirmed toxic (e.g. either input
    is empty) or the prior is 0, the model scores every text as 0.
    """
    if not 0 <= prior < 1:
        raise ValueError("the prior must be at least 0 and below 1")
    texts = select_corpus_texts(documents).where("doc_id IS NOT NULL")
    doc_ids = texts.select("doc_id").distinct()
    sampled_ids = _sample_ids(
        doc_ids.join(toxic_ids.select("doc_id"), "doc_id", "left_semi"),
        max_toxic,
        positive=True,
    )
    sampled_ids = sampled_ids.union(
        _sample_ids(doc_ids, max_unlabelled, positive=False)
    )
    sample = aggregate(
        texts.join(broadcast(sampled_ids), "doc_id"),
        ["doc_id", "positive"],
        text="max(text)",
    )
    sample = materialize(sample, "sample")
    n_toxic, n_unlabelled = sample.selectExpr(
        "count_if(positive)", "count_if(NOT positive)"
    ).first()
    if not (n_toxic and n_unlabelled and prior):
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), -np.inf)

    features = _select_features(sample, n_toxic / n_unlabelled, max_features)
    schema = "doc_id bigint, positive boolean, columns array<int>, rates array<float>"
    rows = map_texts(
        sample, partial(_compute_feature_rates, features=features), schema
    ).toArrow()
    rows = rows.sort_by([("positive", "ascending"), ("doc_id", "ascending")])
    column_indices, offsets = unpack_list_column(rows["columns"])
    feature_matrix = SparseRows(
        offsets_to_row_indices(offsets),
        column_indices.astype(np.intp),
        unpack_list_column(rows["rates"])[0],
    )
    model_params = fit_linear(
        feature_matrix,
        len(features),
        np.asarray(rows["positive"]),
        prior,
        _L1_PENALTY * prior / n_toxic,
    )
    return ToxicityModel(features, *model_params)


def train_on_labels(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Run :func:`train_toxicity` using ``labels`` (``doc_id``, ``toxic``) from a random sample of documents.

    Documents labelled 1 are the confirmed positives. Labels of 0 are only used to estimate the prior,
    and null labels are ignored.
    """
    prior = labels.selectExpr("count_if(toxic = 1) / (count(toxic) + 1)").first()[0]
    return train_toxicity(documents, labels.where("toxic = 1"), prior)


class _WordFeatures:
    """Hashed word and prefix features for a batch of texts.

    ``row`` and ``entry`` hold each word's row index and distinct-word index. ``features`` holds the
    feature hashes of each distinct word.
    """

    def __init__(self, texts: pa.Array) -> None:
        words = Words.alphanumeric(texts)
        self.row = offsets_to_row_indices(words.offsets)
        self.rate_of_one = _TYPICAL_WORDS / (np.diff(words.offsets) + _PADDING_WORDS)
        self.entry, distinct_hashes = pd.factorize(words.hashes())
        distinct_indices = np.empty(len(distinct_hashes), np.int64)
        distinct_indices[self.entry] = np.arange(len(self.entry))

        n_stems = (
            np.clip(words.lengths[distinct_indices], _SHORTEST_STEM - 1, _LONGEST_STEM)
            - _SHORTEST_STEM
            + 1
        )
        stem_hashes = hash_spans(
            words.data,
            np.repeat(words.starts[distinct_indices], n_stems),
            concat_ranges(_SHORTEST_STEM, n_stems),
        )
        hashes = np.insert(
            stem_hashes, lengths_to_offsets(n_stems)[:-1], mix64(distinct_hashes)
        )
        self.features = (hashes >> (64 - _FEATURE_BITS)).view(np.int64)
        self.feature_offsets = lengths_to_offsets(n_stems + 1)

    def occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and the index into ``features`` for every feature occurrence."""
        n_features = np.diff(self.feature_offsets)[self.entry]
        return np.repeat(self.row, n_features), concat_ranges(
            self.feature_offsets[self.entry], n_features
        )


def _sample_ids(doc_ids: DataFrame, n_rows: int, positive: bool) -> DataFrame:
    return (
        doc_ids.orderBy(xxhash64("doc_id"), "doc_id")
        .limit(n_rows)
        .withColumn("positive", lit(positive))
    )


def _select_features(
    sample: DataFrame, toxic_to_unlabelled_ratio: float, max_features: int
) -> np.ndarray:
    doc_frequencies = map_partitions(
        sample,
        _count_document_frequencies,
        "feature int, n_toxic int, n_unlabelled int",
    )
    expected_expr = f"greatest(sum(n_unlabelled), 1) * {toxic_to_unlabelled_ratio}D"
    ranked_features = (
        aggregate(
            doc_frequencies, ["feature"], seen="sum(n_toxic)", expected=expected_expr
        )
        .withColumn("evidence", expr("seen * ln(seen / expected) - seen + expected"))
        .where(f"seen > 2 * expected AND evidence >= {_MIN_FEATURE_SCORE}")
        .orderBy(desc("evidence"), "feature")
    )
    return np.array(
        [row.feature for row in ranked_features.take(max_features)], np.int64
    )


def _count_document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Count the toxic and unlabelled documents in a partition that contain each feature."""
    counts = np.zeros((2, 1 << _FEATURE_BITS), np.int32)
    for rows in (rows for batch in batches for rows in iter_text_slices(batch)):
        words = _WordFeatures(rows["text"])
        row_indices, feature_indices = words.occurrences()
        packed_keys = np.sort(words.features[feature_indices] << 32 | row_indices)
        packed_keys = packed_keys[is_run_start(packed_keys)]
        labels = np.asarray(rows["positive"]).astype(np.int64)[packed_keys & 0xFFFFFFFF]
        np.add.at(
            counts.ravel(), labels << _FEATURE_BITS | packed_keys >> 32, np.int32(1)
        )
    seen_features = np.flatnonzero(counts[0] | counts[1])
    yield {
        "feature": seen_features,
        "n_toxic": counts[1, seen_features],
        "n_unlabelled": counts[0, seen_features],
    }


def _compute_feature_rates(rows: pa.RecordBatch, features: np.ndarray) -> Columns:
    words = _WordFeatures(rows["text"])
    row_indices, feature_indices = words.occurrences()
    column_indices = pd.Index(features).get_indexer(words.features)[feature_indices]
    packed_keys, counts = np.unique(
        (row_indices << 32 | column_indices)[column_indices >= 0], return_counts=True
    )
    offsets = lengths_to_offsets(
        np.bincount(packed_keys >> 32, minlength=rows.num_rows)
    )
    return {
        "doc_id": rows["doc_id"],
        "positive": rows["positive"],
        "columns": build_list_column(packed_keys & 0xFFFFFFFF, offsets),
        "rates": build_list_column(
            (counts * words.rate_of_one[packed_keys >> 32]).astype(np.float32), offsets
        ),
    }
