from __future__ import annotations

import math

import pytest

from dimkeep.llm.backoff import score_documents
from dimkeep.llm.queries import language_model_scores
from tests.llm.brute_force import backoff_scores
from tests.llm.corpora import documents, build_edge_case_corpus, read_table_rows
from tests.support import sort_rows, tuples


def assert_equals_brute_force(scores_df, rows, order=3, counted=lambda doc_id: True):
    reference_scores = backoff_scores(
        [text for _, text in rows], [counted(doc_id) for doc_id, _ in rows], order
    )
    expected = sort_rows(
        (row[0], *result) for row, result in zip(rows, reference_scores)
    )
    actual = tuples(scores_df)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx([row[3] for row in expected])
    assert [row[4] for row in actual] == pytest.approx(
        [10 ** (-log_score / n) if n else None for _, n, _, log_score in expected]
    )


def test_score_matches_manual_calculation(spark):
    actual = tuples(
        score_documents(documents(spark, [(1, "a b c z"), (2, "A b, d. B c")]))
    )
    expected_score = (1 / 6) * (1 / 1) * (0.4 * 1 / 2) * (0.4 * 0.4 * 1 / 6)
    assert actual[0][:4] == (1, 4, 3, pytest.approx(math.log10(expected_score)))


@pytest.mark.usefixtures("many_blocks")
@pytest.mark.parametrize("order", [1, 3, 5])
def test_edge_cases_match_brute_force_across_shards(spark, order):
    assert_equals_brute_force(
        score_documents(documents(spark, build_edge_case_corpus()), order),
        build_edge_case_corpus(),
        order,
    )


def test_uses_ngram_counts_from_corpus_subset(spark):
    scores_df = score_documents(
        documents(spark, build_edge_case_corpus()), counted="doc_id % 2 = 0"
    )
    assert_equals_brute_force(
        scores_df,
        build_edge_case_corpus(),
        counted=lambda doc_id: doc_id is not None and doc_id % 2 == 0,
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_table_and_missing_text(spark, rows):
    assert_equals_brute_force(score_documents(documents(spark, rows)), rows)


def test_job_scores_sample_documents(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    assert_equals_brute_force(language_model_scores(spark, sample_dir), rows)
