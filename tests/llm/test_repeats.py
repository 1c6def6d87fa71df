from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dimkeep.llm.queries import repeated_passages
from dimkeep.llm.repeats import remove_repeats
from dimkeep.llm.suffix_array import suffix_array
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    build_edge_case_corpus,
    generate_text,
    read_table_rows,
)
from tests.support import sort_rows, tuples


def assert_sorts_suffixes(data):
    assert suffix_array(np.frombuffer(data, np.uint8)).tolist() == sorted(
        range(len(data)), key=lambda i: data[i:]
    )


def assert_equals_brute_force(spark, rows, width):
    actual = remove_repeats(documents(spark, rows), width).collect()
    expected = brute_force.remove_repeated_spans([text for _, text in rows], width)
    assert sort_rows(
        (row.doc_id, [tuple(span) for span in row.spans], row.kept) for row in actual
    ) == sort_rows((doc_id, *result) for (doc_id, _), result in zip(rows, expected))


@settings(deadline=None, max_examples=300)
@given(
    st.binary(max_size=60)
    | st.lists(st.sampled_from([0, 1, 255]), max_size=200).map(bytes),
    st.integers(1, 4),
)
def test_suffixes_are_sorted(data, n_copies):
    assert_sorts_suffixes(data * n_copies)


def test_suffixes_are_sorted_for_prose_sequential_and_self_similar_inputs():
    assert_sorts_suffixes(generate_text(random.Random(9), 600).encode() * 2)
    assert_sorts_suffixes(" ".join(map(str, range(1000, 1800))).encode())
    assert_sorts_suffixes(bytes(i.bit_count() % 2 for i in range(4096)))


def test_matches_brute_force_on_edge_cases_and_at_length_threshold(spark):
    rng = random.Random(10)
    exact, too_short, intra_doc, split = (rng.randbytes(100).hex() for _ in range(4))
    texts = [
        f"<{exact}>",
        exact,
        f"<{too_short[:199]}>",
        f"[{too_short[:199]}]",
        f"{intra_doc} and {intra_doc}",
        "x" * 200,
        "y" * 201,
    ]
    texts += [f"({split[:100]}", f"{split[100:]})", split]
    assert_equals_brute_force(
        spark, [*build_edge_case_corpus(), *enumerate(texts, 1000)], 200
    )


@pytest.mark.usefixtures("many_blocks")
@pytest.mark.parametrize("width", [1, 24, 200])
def test_salting_skewed_passage_preserves_all_matches(spark, width):
    rng = random.Random(width)
    shared_passage = generate_text(rng, 25)
    contexts = [generate_text(rng, 12) for _ in range(70)]
    texts = [
        rng.choice(contexts) + shared_passage + rng.choice(contexts) for _ in range(50)
    ] + [generate_text(rng, 40) for _ in range(100)]
    texts += ["".join(rng.choices("ab", k=400)), "z" * 70_000, texts[0], None]
    assert_equals_brute_force(spark, list(enumerate(texts)), width)


def test_drops_partial_utf8_characters_and_preserves_other_columns(spark):
    rows = [(1, "one:abcdefghé!"), (2, "two;abcdefghè?"), (3, None)]
    actual = tuples(
        remove_repeats(documents(spark, rows), 8).select(
            "doc_id", "kept", "text", "row.spans"
        )
    )
    assert actual == [
        (1, b"one:\xa9!", "one:!", "clash"),
        (2, b"two;\xa8?", "two;?", "clash"),
        (3, b"", None, "clash"),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_removes_nothing_from_table_without_text(spark, rows):
    assert_equals_brute_force(spark, rows, 200)


def test_job_matches_brute_force_on_sample_documents(spark, sample_dir):
    rows = sorted(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    expected = zip(
        rows, brute_force.remove_repeated_spans([text for _, text in rows], 200)
    )
    assert tuples(repeated_passages(spark, sample_dir)) == [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for (doc_id, text), (spans, deduped) in expected
    ]
