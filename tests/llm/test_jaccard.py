from __future__ import annotations

import random

import pytest

from dimkeep.llm.components import label_components
from dimkeep.llm.jaccard import find_near_duplicates
from dimkeep.llm.queries import near_duplicate_groups
from dimkeep.sources.small import create_small_dataframe
from tests.llm.brute_force import jaccard_components
from tests.llm.corpora import (
    documents,
    build_edge_case_corpus,
    generate_text,
    read_table_rows,
)
from tests.support import sort_rows, tuples


def numbered_words(start, stop):
    return " ".join(f"w{index}" for index in range(start, stop))


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    at_threshold = [numbered_words(0, 104), numbered_words(0, 84)]
    below_threshold = [numbered_words(200, 304), numbered_words(200, 283)]
    chain = [numbered_words(start, start + 100) for start in range(1000, 1300, 10)]
    normalization_cases = ["É a b", "é a b", "é\tA\n\nB", "é a b"]
    rows = [
        *build_edge_case_corpus(),
        *enumerate(
            [*at_threshold, *below_threshold, *chain, *normalization_cases], 1000
        ),
    ]
    actual = tuples(find_near_duplicates(documents(spark, rows)))
    assert actual == sort_rows(jaccard_components(rows))
    components = [component for doc_id, _, component in actual if 1000 <= doc_id < 2000]
    assert components == [1000, 1000, 1002, 1003, *[1004] * 30, 1034, 1035, 1035, 1037]


@pytest.mark.usefixtures("many_blocks")
def test_large_cluster_and_shared_boilerplate_are_split_across_groups(spark):
    rng = random.Random(11)
    original_words = generate_text(rng, 80).split()
    boilerplate = generate_text(rng, 50)
    edited_texts = [
        " ".join(
            word if rng.random() > 0.015 else generate_text(rng, 1)
            for word in original_words
        )
        for _ in range(120)
    ]
    boilerplate_texts = [
        f"{generate_text(rng, rng.randint(1, 12))} {boilerplate} {generate_text(rng, rng.randint(1, 6))}"
        for _ in range(120)
    ]
    texts = (
        edited_texts + boilerplate_texts + [generate_text(rng, 40) for _ in range(100)]
    )
    rows = list(enumerate(rng.sample(texts, len(texts))))
    assert tuples(
        find_near_duplicates(documents(spark, rows), group_size=8)
    ) == jaccard_components(rows)


@pytest.mark.parametrize(
    ("percent", "n_words", "group_size"),
    [(50, 60, 1), (66, 22, 3), (80, 14, 128), (100, 8, 2)],
)
def test_heavily_overlapping_sets_match_brute_force(
    spark, percent, n_words, group_size
):
    rng = random.Random(percent)
    rows = [
        (doc_id, " ".join(map(str, rng.sample(range(n_words), rng.randint(3, 8)))))
        for doc_id in range(400)
    ]
    expected = jaccard_components(rows, percent, n=1)
    assert 30 < len({component for _, _, component in expected}) < 390
    assert (
        tuples(
            find_near_duplicates(documents(spark, rows), percent / 100, 1, group_size)
        )
        == expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_table_without_text_has_no_near_duplicates(spark, rows):
    assert tuples(find_near_duplicates(documents(spark, rows))) == [
        (doc_id, 0, doc_id) for doc_id, _ in rows
    ]


@pytest.mark.usefixtures("many_blocks")
def test_labels_components_when_edges_exceed_per_task_limit(spark):
    edges = [(node, node + 1) for node in range(200)] + [
        (500, node) for node in range(300, 400)
    ]
    expected = [(node, 0) for node in range(201)] + [
        (node, 300) for node in [*range(300, 400), 500]
    ]
    assert (
        tuples(
            label_components(create_small_dataframe(spark, edges, "a bigint, b bigint"))
        )
        == expected
    )


def test_job_groups_sample_documents(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    assert tuples(near_duplicate_groups(spark, sample_dir)) == sort_rows(
        jaccard_components(rows)
    )
