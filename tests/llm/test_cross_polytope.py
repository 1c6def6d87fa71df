from __future__ import annotations

import itertools
import math
import tracemalloc
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from dimkeep.llm import cross_polytope
from dimkeep.llm.cross_polytope import CrossPolytopeIndex, Rotations, hadamard_transform
from dimkeep.llm.queries import nearest_embeddings
from dimkeep.sources.small import create_small_dataframe
from tests.llm.corpora import read_table_rows
from tests.support import tuples


def create_embeddings_df(spark, rows):
    df = create_small_dataframe(spark, rows, "vec_id bigint, embedding array<double>")
    return df.selectExpr("*", "1 AS shard", "2 AS score")


def inner_product(left, right):
    return list(itertools.accumulate(a * b for a, b in zip(left, right)))[-1]


def exact_neighbours(rows, query_ids, k):
    for query_id, query in rows:
        if query_id in query_ids:
            scored = [
                (-inner_product(query, vector), vec_id)
                for vec_id, vector in rows
                if vec_id != query_id
            ]
            yield from (
                (query_id, rank, vec_id, -score)
                for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)
            )


def probed_neighbours(rows, queries, k, recall):
    """Run a reference multi-probe search on a single shard, one query at a time, retaining all scores."""
    ids, vectors = map(np.array, zip(*rows))
    buckets = [
        projections.argmax(axis=1) for projections in Rotations().axis_nearness(vectors)
    ]
    for query_id, query in queries:
        scores = np.array([inner_product(query, vector) for _, vector in rows])
        probe_orders = [
            np.argsort(-projections[0])
            for projections in Rotations().axis_nearness(np.array([query]))
        ]
        collision_depths = np.min(
            [np.argsort(order)[codes] for order, codes in zip(probe_orders, buckets)],
            axis=0,
        )
        collision_probs = cross_polytope._estimate_collision_probabilities(
            len(probe_orders[0]) // 2
        )
        depth = 0
        miss_prob = 1
        while miss_prob > 1 - recall:
            depth = min(depth + 1 + depth // 3, len(probe_orders[0]))
            cutoff_score = sorted(
                [*scores[collision_depths < depth], *[-math.inf] * (k + 1)]
            )[-k - 1]
            cosine = max(
                cutoff_score
                / np.linalg.norm(query)
                / np.linalg.norm(vectors, axis=1).max(),
                -1,
            )
            miss_prob = (
                1
                - collision_probs[
                    int((cosine + 1) / 2 * (len(collision_probs) - 1)), depth - 1
                ]
            ) ** len(probe_orders)
        candidate_mask = (collision_depths < depth) & (ids != query_id)
        top_k = sorted(zip(-scores[candidate_mask], ids[candidate_mask]))[:k]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        )


def compute_recall(actual, exact):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in exact}
    ) / len(exact)


def test_fast_transform_matches_hadamard_matrix_and_rotations_preserve_angles():
    matrix = (
        np.array(
            [
                [(-1) ** (row & column).bit_count() for column in range(16)]
                for row in range(16)
            ]
        )
        / 4
    )
    assert np.allclose(hadamard_transform(np.eye(16)), matrix)
    for projections in Rotations(n_tables=3).axis_nearness(np.eye(5)):
        assert np.allclose(projections @ projections.T, 2 * np.eye(5), atol=1e-5)


def test_job_reaches_90_percent_recall_with_exact_scores(spark, sample_dir):
    rows = read_table_rows(sample_dir, "embeddings", "vec_id", "embedding")
    exact = list(exact_neighbours(rows, range(0, len(rows), 20), 20))
    actual = tuples(nearest_embeddings(spark, sample_dir))
    vector_by_id = dict(rows)
    assert [row[:2] for row in actual] == sorted(row[:2] for row in exact)
    assert compute_recall(actual, exact) >= 0.9
    assert all(
        score == inner_product(vector_by_id[query_id], vector_by_id[vec_id])
        for query_id, _, vec_id, score in actual
    )
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))


def test_maintains_recall_across_shards_with_unequal_norms_and_duplicates(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((1500, 24)) * rng.lognormal(0, 0.5, (1500, 1))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    index = CrossPolytopeIndex(create_embeddings_df(spark, rows), shard_values=64 * 300)
    queries_df = create_embeddings_df(spark, rows[::25])
    neighbours_df = index.search(queries_df, 10)
    recall = compute_recall(
        tuples(neighbours_df), list(exact_neighbours(rows, range(0, 1500, 25), 10))
    )
    assert recall >= 0.9
    assert index.measure_recall(queries_df, neighbours_df, 10) == pytest.approx(recall)


def test_lower_recall_target_reduces_probing(spark):
    vectors_df = create_embeddings_df(
        spark, enumerate(np.random.default_rng(4).standard_normal((800, 64)).tolist())
    )
    index = CrossPolytopeIndex(vectors_df)
    queries_df = vectors_df.filter("vec_id < 30")
    assert (
        0.3
        <= index.measure_recall(
            queries_df, index.search(queries_df, 10, recall=0.3), 10
        )
        < 0.9
    )


def test_small_index_returns_all_valid_vectors_and_breaks_ties_by_id(spark):
    valid_rows = [
        (0, [1, 2, 0]),
        (9, [-1, -2, 0]),
        (5, [3, 0, 1]),
        (4, [3, 0, 1]),
        (7, [0, 0, 1e-30]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0, 0.0],
        [1.0, None, 1.0],
        [math.nan, 1.0, 1.0],
        [-math.inf, 1.0, 1.0],
        [1.0, 1.0],
    ]
    vectors_df = create_embeddings_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0, 1.0])]
    )
    neighbours_df = CrossPolytopeIndex(vectors_df).search(
        vectors_df.union(vectors_df), 20
    )
    assert tuples(neighbours_df) == sorted(exact_neighbours(valid_rows, range(10), 20))


@pytest.mark.parametrize("recall", [0.5, 0.95])
def test_search_matches_reference_with_duplicate_vectors_and_ids(spark, recall):
    vectors = np.random.default_rng(5).standard_normal((900, 32))
    vectors[:300:3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    queries = rows[:40]
    rows += (
        [rows[0]] * 9
        + [rows[3]] * 2
        + [(1, (vectors[1] * (1 + step / 100)).tolist()) for step in range(9)]
    )
    neighbours_df = CrossPolytopeIndex(create_embeddings_df(spark, rows)).search(
        create_embeddings_df(spark, queries), 5, recall
    )
    assert tuples(neighbours_df) == sorted(probed_neighbours(rows, queries, 5, recall))


@pytest.mark.parametrize("n_copies", [0, 4000])
def test_task_peak_memory_is_below_full_score_matrix_size(n_copies):
    vectors = np.random.default_rng(6).standard_normal((8000, 64))
    vectors[:n_copies] = vectors[0]
    batch = pa.record_batch({"vec_id": np.arange(8000), "embedding": list(vectors)})
    shard = pa.table(next(cross_polytope._hash_vectors([batch], Rotations())))
    prober_factory = partial(cross_polytope._Prober, rotations=Rotations(), recall=0.95)
    tracemalloc.start()
    try:
        results = list(
            cross_polytope._search_shard(shard.slice(0, 512), shard, 20, prober_factory)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sum(len(chunk["vec_id"]) for chunk in results) == 512 * 20
    assert peak_bytes < 512 * 8000 * vectors.itemsize


def test_empty_table_has_no_neighbours(spark):
    assert (
        CrossPolytopeIndex(create_embeddings_df(spark, []))
        .search(create_embeddings_df(spark, [(1, [1.0])]), 3)
        .isEmpty()
    )
