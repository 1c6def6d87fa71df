from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dimkeep.llm.queries import benchmark_leaks
from dimkeep.llm.tiling import find_contamination, greedy_string_tiling
from dimkeep.sources.small import create_small_dataframe
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    build_edge_case_corpus,
    generate_text,
    read_table_rows,
)
from tests.support import sort_rows, tuples

SMALL_VOCAB_SEQUENCES = st.lists(st.integers(1, 3), max_size=30)


def create_benchmark_df(spark, items):
    return create_small_dataframe(
        spark, items, "item_id bigint, text string"
    ).selectExpr("*", "0 AS doc_id", "1 AS seeds")


def expected_leaks(rows, items, min_match=4):
    def extract_words_and_ngrams(text):
        tokens = brute_force.tokenize_words(text)
        return tokens, set(zip(*(tokens[start:] for start in range(min_match))))

    tokenized_items = [
        (item_id, *extract_words_and_ngrams(text)) for item_id, text in items
    ]
    for doc_id, text in rows:
        doc_words, doc_ngrams = extract_words_and_ngrams(text)
        for item_id, item_words, item_ngrams in tokenized_items:
            tiles = (
                sorted(brute_force.tiles(item_words, doc_words, min_match))
                if doc_ngrams & item_ngrams
                else []
            )
            if (
                tiles
                and (
                    coverage := sum(length for _, _, length in tiles) / len(item_words)
                )
                >= 0.5
            ):
                yield doc_id, item_id, coverage, tiles


@settings(deadline=None, max_examples=300)
@given(SMALL_VOCAB_SEQUENCES, SMALL_VOCAB_SEQUENCES, st.integers(1, 4))
def test_rolling_hash_tiling_matches_brute_force(item, text, min_match):
    assert greedy_string_tiling(item, text, min_match) == brute_force.tiles(
        item, text, min_match
    )


@pytest.mark.usefixtures("many_blocks")
def test_detects_reordered_edited_and_partial_passages_among_edge_cases(spark):
    rng = random.Random(6)
    items = [
        (item_id, f"Which of the following is {generate_text(rng, 35)}")
        for item_id in range(8)
    ]
    segments = [
        [" ".join(text.split(" ")[start : start + 5]) for start in range(0, 40, 5)]
        for _, text in items
    ]
    contaminated_rows = [
        (1001, f"{generate_text(rng, 3000)} {items[0][1]}"),
        (1002, " ".join(reversed(segments[1]))),
        (
            1003,
            " ".join(f"{segment} {generate_text(rng, 20)}" for segment in segments[2]),
        ),
        (1004, items[3][1].title().replace(" ", " — ")),
        (1005, " ".join(segments[4][:6])),
        (None, items[5][1] + " " + items[6][1]),
    ]
    clean_rows = [
        (1006, " ".join(segments[7][:2] * 9)),
        (1007, "Which of the following is true?"),
    ]
    rows = [
        *build_edge_case_corpus(),
        *contaminated_rows,
        contaminated_rows[1],
        *clean_rows,
    ]
    items += [(8, None), (9, ""), (10, "two words"), (11, items[0][1])]

    leaks = find_contamination(
        documents(spark, rows), create_benchmark_df(spark, items)
    ).collect()
    actual = sort_rows((*row[:3], [tuple(tile) for tile in row.tiles]) for row in leaks)
    assert actual == sort_rows(expected_leaks(rows, items))
    assert {row.doc_id for row in leaks} == {doc_id for doc_id, _ in contaminated_rows}


def test_finds_no_contamination_when_either_input_is_empty(spark):
    rows = [(1, "one two three four five")]
    assert find_contamination(
        documents(spark, rows), create_benchmark_df(spark, [])
    ).isEmpty()
    assert find_contamination(
        documents(spark, []), create_benchmark_df(spark, rows)
    ).isEmpty()


def test_job_flags_contaminated_sample_documents(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    contaminated_ids = {
        leak[0]
        for leak in expected_leaks(
            rows, read_table_rows(sample_dir, "benchmark", "item_id", "text")
        )
    }
    actual = tuples(benchmark_leaks(spark, sample_dir).select("doc_id", "contaminated"))
    assert contaminated_ids and actual == sorted(
        (doc_id, doc_id in contaminated_ids) for doc_id, _ in rows
    )
