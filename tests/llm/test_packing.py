from __future__ import annotations

import itertools
import math
import random
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dimkeep.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    chunk_documents,
    improve_by_swaps,
    pack_chunks,
)
from dimkeep.llm.queries import packed_documents
from tests.llm import brute_force
from tests.llm.corpora import documents, build_edge_case_corpus, read_table_rows
from tests.support import sort_rows, tuples


def get_bin_totals(bins, sizes):
    return [sum(sizes[item] for item in items) for items in bins]


def expected_pieces(tokenizer_dir, rows, capacity):
    ids_per_doc = brute_force.token_ids(
        tokenizer_dir / "word_bpe_49k.json", [text for _, text in rows], 1
    )
    for (doc_id, _), ids in zip(rows, ids_per_doc):
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), brute_force.as_bytes(chunk)


def get_sequence_lengths(packed_df):
    """Return the token count of each sequence, asserting that its chunks are contiguous."""
    sequence_lengths = []
    for _, chunks in itertools.groupby(
        tuples(packed_df.select("sequence_id", "offset", "length")), lambda row: row[0]
    ):
        _, offsets, lengths = zip(*chunks)
        assert [*offsets, sum(lengths)] == list(
            itertools.accumulate(lengths, initial=0)
        )
        sequence_lengths.append(sum(lengths))
    return sequence_lengths


@settings(deadline=None)
@given(st.lists(st.integers(1, 100), max_size=60))
def test_local_search_preserves_items_and_never_decreases_squared_fill(sizes):
    initial_bins = best_fit_decreasing(sizes, 100)
    improved_bins = improve_by_swaps(initial_bins, sizes, 100)
    assert sorted(itertools.chain(*improved_bins)) == list(range(len(sizes)))
    assert all(0 < fill <= 100 for fill in get_bin_totals(improved_bins, sizes))
    assert sum(fill**2 for fill in get_bin_totals(improved_bins, sizes)) >= sum(
        fill**2 for fill in get_bin_totals(initial_bins, sizes)
    )


@pytest.mark.parametrize(
    ("sizes", "bins"),
    [
        pytest.param([6, 4], [[0], [1]], id="move"),
        pytest.param([5, 4, 5, 3, 3], [[0, 1], [2, 3], [4]], id="one for one"),
        pytest.param([4, 4, 3, 3, 3, 3], [[0, 1], [2, 3, 4], [5]], id="two for one"),
    ],
)
def test_swaps_eliminate_one_bin(sizes, bins):
    assert len(improve_by_swaps(bins, sizes, 10)) == len(bins) - 1


def test_local_search_closes_most_of_best_fit_optimality_gap():
    rng = random.Random(5)
    sizes = [rng.randint(800, 2000) for _ in range(3000)]
    initial_bins = best_fit_decreasing(sizes, 4096)
    lower_bound = math.ceil(sum(sizes) / 4096)
    assert (
        len(improve_by_swaps(initial_bins, sizes, 4096)) - lower_bound
        < (len(initial_bins) - lower_bound) / 2
    )


def test_edge_case_documents_round_trip_through_packing(spark, tokenizer_dir):
    rows = build_edge_case_corpus()
    chunks_df = chunk_documents(
        documents(spark, rows), str(tokenizer_dir / "word_bpe_49k.json"), 1, 256
    )
    packed_df = pack_chunks(
        chunks_df.selectExpr("*", "7 AS item", "8 AS row", "9 AS offset"),
        256,
        group_pieces=100,
    )
    expected = sort_rows(expected_pieces(tokenizer_dir, rows, 256))
    assert tuples(packed_df.select(*chunks_df.columns, "item", "row")) == [
        (*chunk, 7, 8) for chunk in expected
    ]
    assert max(get_sequence_lengths(packed_df)) == 256

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    for sequence_id, offset, ids in tuples(
        packed_df.select("sequence_id", "offset", "ids")
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_pack_chunks_handles_empty_input_and_rejects_oversized_chunks(
    spark, tokenizer_dir
):
    chunks_df = chunk_documents(
        documents(spark, []), str(tokenizer_dir / "word_bpe_49k.json"), 1, 8
    )
    assert pack_chunks(chunks_df, 8).isEmpty()
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        pack_chunks(spark.sql("SELECT 9 AS length"), 8)


def test_job_packs_sample_into_minimum_number_of_sequences(
    spark, sample_dir, tokenizer_dir
):
    packed_df = packed_documents(spark, sample_dir)
    expected = expected_pieces(
        tokenizer_dir, read_table_rows(sample_dir, "documents", "doc_id", "text"), 4096
    )
    assert [row[:5] for row in tuples(packed_df)] == sorted(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected
    )
    lengths = get_sequence_lengths(packed_df)
    assert max(lengths) <= 4096 and len(lengths) == math.ceil(sum(lengths) / 4096)
