from __future__ import annotations

import random
import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from dimkeep.llm.pu_learning import (
    SparseRows,
    fit_linear,
    compute_risk_gradients,
    sigmoid,
)
from dimkeep.llm.queries import toxicity_scores
from dimkeep.llm.toxicity import train_on_labels, train_toxicity
from dimkeep.sources.small import create_small_dataframe
from tests.llm.corpora import (
    documents,
    build_edge_case_corpus,
    generate_text,
    read_table_rows,
)
from tests.support import tuples


def test_class_prior_corrects_for_unlabelled_positives():
    # 200 labelled positives and 1,000 unlabelled rows, of which 300 are positive. Feature 0 indicates a positive.
    is_labelled = np.arange(1200) < 200
    positive_indices = np.arange(500)
    weights, bias = fit_linear(
        SparseRows(positive_indices, positive_indices * 0, np.ones(500)),
        1,
        is_labelled,
        prior=0.3,
        shrinkage=1e-4,
    )
    assert sigmoid(weights[0] + bias) > 0.9 and sigmoid(bias) < 0.1


def test_negative_risk_reverses_gradient():
    is_labelled = np.array([True, False, False, False])
    overfit_logits = np.array([4.0, -4, -4, -4])
    zero_logits = np.zeros(4)
    assert (
        compute_risk_gradients(zero_logits, is_labelled, 0.25)[0]
        < 0
        < compute_risk_gradients(overfit_logits, is_labelled, 0.25)[0]
    )


def test_detects_unlabelled_and_inflected_toxic_terms_anywhere_in_text(spark):
    # "grumbl" is a synthetic placeholder for a toxic term.
    rng = random.Random(8)
    toxic_rows = [
        (doc_id, f"{generate_text(rng, 30)} grumbl{rng.choice('aeiou')}{doc_id}")
        for doc_id in range(1000, 1100)
    ]
    toxic_suffix_row = (1100, f"{generate_text(rng, 5000)} {'GRUMBLERS! ' * 200}")
    rows = [
        *build_edge_case_corpus(),
        *toxic_rows,
        toxic_suffix_row,
        *((doc_id, generate_text(rng, 30)) for doc_id in range(2000, 2500)),
    ]
    corpus_df = documents(spark, rows)
    positives_df = spark.range(1000, 1040).toDF("doc_id")
    model = train_toxicity(
        corpus_df,
        positives_df.union(positives_df),
        prior=101 / len(rows),
        max_unlabelled=600,
    )

    scores = tuples(corpus_df.select("doc_id", "text", model.score(corpus_df)))
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, _, score in scores)
    assert [doc_id for doc_id, _, score in scores if score >= 0.3] == list(
        range(1000, 1101)
    )
    assert {score for _, text, score in scores if not text} == {
        min(score for _, _, score in scores)
    }


def test_scores_are_zero_without_labelled_positives(spark):
    corpus_df = documents(spark, [(1, "some words"), (2, None), (3, "")])
    for train_df, labels in (
        (corpus_df, [(1, 0), (2, None), (99, 1)]),
        (corpus_df, []),
        (corpus_df.limit(0), [(1, 1)]),
    ):
        model = train_on_labels(
            train_df, create_small_dataframe(spark, labels, "doc_id bigint, toxic int")
        )
        assert tuples(corpus_df.select(model.score(corpus_df))) == [(0.0,)] * 3


def test_job_has_high_precision_and_recall_on_held_out_documents(spark, data_dir):
    source_dir = str(data_dir / "sf0.1")
    label_by_doc = dict(read_table_rows(source_dir, "labels", "doc_id", "toxic"))
    scores = tuples(toxicity_scores(spark, source_dir))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, held_out, _, _ in scores
    )
    outcomes = [
        (predicted, label_by_doc.get(doc_id))
        for doc_id, held_out, _, predicted in scores
        if held_out
    ]
    true_pos, false_pos, false_neg = (
        outcomes.count(case) for case in ((1, 1), (1, 0), (0, 1))
    )
    assert (
        true_pos / (true_pos + false_neg) >= 0.9
        and true_pos / (true_pos + false_pos) >= 0.9
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    flipped_labels = [
        {
            "doc_id": doc_id,
            "toxic": 1 - toxic if zlib.crc32(str(doc_id).encode()) % 4 == 2 else toxic,
        }
        for doc_id, toxic in read_table_rows(sample_dir, "labels", "doc_id", "toxic")
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    shutil.copy(f"{sample_dir}/documents.parquet", tmp_path)
    assert tuples(toxicity_scores(spark, str(tmp_path))) == tuples(
        toxicity_scores(spark, sample_dir)
    )
