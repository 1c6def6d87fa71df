"""Maximum inner product search with cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

Each hash table applies a pseudo-random rotation (three rounds of random sign flips and fast Hadamard
transforms) and buckets a vector by its nearest signed axis. A query probes the buckets of every table
from nearest to farthest (multi-probe LSH). Candidates are reranked by their exact inner products.

The index is sharded by id rather than by bucket, so each vector is stored once for all tables and a
bucket cannot cause skew, however many duplicates it holds. Each query block is sent to every shard.

Probe depth is adaptive. A query's current k-th best score bounds the angle to any better vector, and
probing continues until such a vector would have been found with high probability.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dimkeep.llm.arrays import (
    build_list_column,
    lengths_to_offsets,
    concat_ranges,
    unpack_list_column,
)
from dimkeep.llm.runtime import Columns, OutputSchema, map_partitions
from dimkeep.sources.scratch import materialize

_N_ROUNDS = 3
_QUERY_VALUES_PER_BATCH = 1 << 18
_SCORES_PER_BATCH = 1 << 17
_N_COSINES, _N_SIMULATED_PAIRS = 50, 4000

# Minimum dimension assumed when sizing partitions and batches. This also bounds the scores per task.
_MIN_VALUES = 64

# Matrix multiplication has no fixed summation order. Scores within this tolerance of the k-th best,
# relative to the maximum possible score, are recomputed in a fixed order before breaking ties.
_ROUNDING_TOLERANCE = 1e-12

# Row indices of a set of queries and of the candidate vectors to score them against.
CandidateGroup = tuple[np.ndarray, np.ndarray]
SearchFn = Callable[["_Shortlist"], None]


@dataclass(frozen=True)
class Rotations:
    """Pseudo-random rotations for the hash tables. They are derived from the seed and need no fitting."""

    n_tables: int = 16
    seed: int = 0

    def axis_nearness(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, for each table, the inner product of each rotated unit vector with each signed axis."""
        n_axes = 1 << (vectors.shape[1] - 1).bit_length()
        unit_vectors = np.zeros((n_axes, len(vectors)), np.float32)
        unit_vectors[: vectors.shape[1]] = (vectors / _row_norms(vectors)[:, None]).T
        rng = np.random.default_rng(self.seed)
        for table_signs in rng.choice(
            np.float32([-1, 1]), (self.n_tables, _N_ROUNDS, n_axes, 1)
        ):
            rotated = unit_vectors
            for round_signs in table_signs:
                rotated = hadamard_transform(rotated * round_signs)
            yield np.concatenate([rotated, -rotated]).T


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. The length must be a power of two."""
    n_axes, result = len(columns), columns
    for level in range(n_axes.bit_length() - 1):
        halves = result.reshape(1 << level, 2, -1)
        result = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return result.reshape(columns.shape) / math.sqrt(n_axes)


class CrossPolytopeIndex:
    """An LSH index over a DataFrame with ``vec_id`` and ``embedding`` columns.

    Rows with a null id, and vectors that are null, empty, zero or contain a null or non-finite component,
    are excluded from both the index and the queries. Vectors of different dimensions are never compared.
    Duplicate rows are separate candidates. Other columns are ignored, and empty input gives no neighbours.
    """

    def __init__(
        self,
        vectors: DataFrame,
        rotations: Rotations = Rotations(),
        shard_values: int = 1 << 19,
    ) -> None:
        """Build the index. Each shard or query block holds about ``shard_values`` vector components."""
        self._rotations = rotations
        self._shard_values = shard_values
        schema = "vec_id bigint, embedding array<double>, buckets array<int>"
        self.rows = materialize(
            map_partitions(
                _filter_valid_vectors(vectors),
                partial(_hash_vectors, rotations=rotations),
                schema,
            ),
            "index",
        )

    def search(self, queries: DataFrame, k: int, recall: float = 0.95) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's approximate top ``k``.

        Queries use the same columns as the indexed vectors and never match their own id. Each true
        neighbour is found with a probability of at least about ``recall``. Ties go to the smaller id.
        """
        return self._best(
            queries, k, partial(_Prober, rotations=self._rotations, recall=recall)
        )

    def measure_recall(self, queries: DataFrame, results: DataFrame, k: int) -> float:
        """Return the recall of ``results`` against the brute-force top ``k``. Use a small query sample."""
        ground_truth = self._best(
            queries, k, lambda vectors, buckets: _Shortlist.score_all
        )
        hits = results.selectExpr("query_id", "vec_id", "1 AS hit").distinct()
        recall = (
            ground_truth.join(hits, ["query_id", "vec_id"], "left")
            .agg(expr("avg(coalesce(hit, 0))"))
            .first()[0]
        )
        return 1.0 if recall is None else recall

    def _best(
        self,
        queries: DataFrame,
        k: int,
        search_factory: Callable[[np.ndarray, np.ndarray], SearchFn],
    ) -> DataFrame:
        if k < 1:
            raise ValueError("k must be at least 1")
        queries = _filter_valid_vectors(queries).distinct()
        n_shards = self._n_parts(self.rows)
        n_blocks = self._n_parts(queries)
        output_schema = OutputSchema(
            queries.sparkSession, "query_id bigint, vec_id bigint, score double"
        )
        group_keys = ["n_values", "shard", "block"]
        blocks = _partition_and_replicate(
            queries, "block", n_blocks, "shard", n_shards
        ).groupBy(*group_keys)
        shards = _partition_and_replicate(
            self.rows, "shard", n_shards, "block", n_blocks
        ).groupBy(*group_keys)
        shard_results = blocks.cogroup(shards).applyInArrow(
            lambda block, shard: output_schema.table(
                _search_shard(block, shard, k, search_factory)
            ),
            output_schema.fields,
        )
        rank_expr = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
        return shard_results.selectExpr(
            "query_id", rank_expr, "vec_id", "score"
        ).filter(f"rank <= {k}")

    def _n_parts(self, vectors: DataFrame) -> int:
        n_values = (
            vectors.agg(expr(f"sum(greatest(size(embedding), {_MIN_VALUES}))")).first()[
                0
            ]
            or 1
        )
        return math.ceil(n_values / self._shard_values)


class _Shortlist:
    """Tracks each query's top ``k`` candidates within one shard.

    Scores below a query's current top scores affect neither its result nor its probe depth, so they are discarded.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
        k: int,
    ) -> None:
        self.queries, self._query_ids = queries, query_ids
        self._ids = ids
        self._vectors = vectors
        self._k = k
        self._lengths = _row_norms(queries)
        self._longest = _row_norms(vectors).max()
        self._listed = np.zeros((len(queries), len(vectors)), bool)
        self._floors = np.full(len(queries), -np.inf)
        # Top scores in ascending order. Self-matches (same id) affect probe depth but are never returned.
        self._best_own, self._best_other = np.full(
            (2, len(queries), min(k, len(vectors)) + 1), -np.inf
        )

    def score(self, candidate_groups: Iterable[CandidateGroup]) -> None:
        """Score the query-vector pairs in the candidate groups. Pairs must be unique within a call."""
        queries, vectors = self.queries, self._vectors
        for batch in _batch_candidate_groups(candidate_groups):
            products = [
                queries.take(query_idx, axis=0) @ vectors.take(vector_idx, axis=0).T
                for query_idx, vector_idx in batch
            ]
            scores, (query_idx, vector_idx) = np.concatenate(
                [product.ravel() for product in products]
            ), _expand_candidate_pairs(batch)
            eligible_idx = np.flatnonzero(scores >= self._floors[query_idx])
            self._add(
                query_idx[eligible_idx], vector_idx[eligible_idx], scores[eligible_idx]
            )

    def score_all(self) -> None:
        """Score every query against every vector."""
        self.score([(np.arange(len(self.queries)), np.arange(len(self._vectors)))])

    def least_cosines(self, query_idx: np.ndarray) -> np.ndarray:
        """Return, for each given query, a lower bound on the cosine similarity of a better-scoring vector."""
        # Use k + 1 because the query itself may be among the candidates.
        cutoff_scores = _kth_largest(
            np.hstack([self._best_own[query_idx], self._best_other[query_idx]]),
            self._k + 1,
        )
        return cutoff_scores / self._lengths[query_idx] / self._longest

    def reranked(self) -> Columns:
        """Return each query's top ``k`` by exact score. Ties go to the earlier vector."""
        top_ids, top_scores = [], []
        for query_id, query, min_score, is_candidate in zip(
            self._query_ids, self.queries, self._floors, self._listed
        ):
            candidate_idx = is_candidate.nonzero()[0]
            eligible_idx = candidate_idx[
                (self._vectors[candidate_idx] @ query >= min_score)
                & (self._ids[candidate_idx] != query_id)
            ]
            exact_scores = np.cumsum(self._vectors[eligible_idx] * query, axis=1)[:, -1]
            order = np.argsort(-exact_scores, kind="stable")[: self._k]
            top_ids.append(self._ids[eligible_idx[order]])
            top_scores.append(exact_scores[order])
        return {
            "query_id": np.repeat(self._query_ids, [len(ids) for ids in top_ids]),
            "vec_id": np.concatenate(top_ids),
            "score": np.concatenate(top_scores),
        }

    def _add(
        self, query_idx: np.ndarray, vector_idx: np.ndarray, scores: np.ndarray
    ) -> None:
        # Deduplicate pairs, since the same pair can collide in several hash tables.
        is_new = ~self._listed[query_idx, vector_idx]
        is_self_match = self._query_ids[query_idx] == self._ids[vector_idx]
        for top_scores, mask in (
            (self._best_own, is_new & is_self_match),
            (self._best_other, is_new & ~is_self_match),
        ):
            _update_top_k(top_scores, query_idx[mask], scores[mask])
        self._floors = (
            self._best_other[:, 0] - _ROUNDING_TOLERANCE * self._lengths * self._longest
        )
        keep_mask = is_new & (scores >= self._floors[query_idx])
        self._listed[query_idx[keep_mask], vector_idx[keep_mask]] = True


class _Prober:
    """Runs a multi-probe search of one shard's hash tables for a shortlist's queries."""

    def __init__(
        self,
        vectors: np.ndarray,
        buckets: np.ndarray,
        rotations: Rotations,
        recall: float,
    ) -> None:
        self._rotations, self._recall = rotations, recall
        self._n_buckets = 2 << (vectors.shape[1] - 1).bit_length()
        self._tables = [
            self._by_bucket(np.arange(len(bucket_ids)), bucket_ids)
            for bucket_ids in buckets.T
        ]

    def __call__(self, shortlist: _Shortlist) -> None:
        probe_orders = [
            np.argsort(-axis_scores, axis=1).astype(
                np.min_scalar_type(self._n_buckets - 1)
            )
            for axis_scores in self._rotations.axis_nearness(shortlist.queries)
        ]
        active_idx = np.arange(len(shortlist.queries))
        depth = 0
        while len(active_idx) and depth < self._n_buckets:
            n_probes = min(1 + depth // 3, self._n_buckets - depth)
            query_idx = np.repeat(active_idx, n_probes)
            for table, order in zip(self._tables, probe_orders):
                shortlist.score(
                    zip(
                        self._by_bucket(
                            query_idx,
                            order[active_idx, depth : depth + n_probes].ravel(),
                        ),
                        table,
                    )
                )
            depth += n_probes
            active_idx = active_idx[
                self._miss_chance(shortlist.least_cosines(active_idx), depth)
                > 1 - self._recall
            ]

    def _miss_chance(self, cosines: np.ndarray, depth: int) -> np.ndarray:
        cosine_bins = np.floor(
            (np.clip(np.nan_to_num(cosines, nan=-1), -1, 1) + 1) / 2 * _N_COSINES
        ).astype(int)
        return (
            1
            - _estimate_collision_probabilities(self._n_buckets // 2)[
                cosine_bins, depth - 1
            ]
        ) ** len(self._tables)

    def _by_bucket(self, rows: np.ndarray, bucket_ids: np.ndarray) -> list[np.ndarray]:
        offsets = lengths_to_offsets(
            np.bincount(bucket_ids, minlength=self._n_buckets)
        ).tolist()
        sorted_rows = rows[np.argsort(bucket_ids, kind="stable")]
        return [sorted_rows[start:stop] for start, stop in zip(offsets, offsets[1:])]


@lru_cache
def _estimate_collision_probabilities(n_axes: int) -> np.ndarray:
    """Estimate the single-table collision probability by cosine and probe count, using Monte Carlo sampling."""
    n_pairs = min(_N_SIMULATED_PAIRS, max((1 << 21) // n_axes, 256))
    query, noise = np.random.default_rng(0).standard_normal(
        (2, n_pairs, n_axes), np.float32
    )
    axis_scores = np.concatenate([query, -query], axis=1)
    pair_idx = np.arange(n_pairs)
    probabilities = []
    for cosine in np.linspace(-1, 1, _N_COSINES + 1).tolist():
        vector = cosine * query + math.sqrt(1 - cosine**2) * noise
        axis = np.abs(vector).argmax(axis=1)
        probe_ranks = (
            axis_scores
            > (query[pair_idx, axis] * np.sign(vector[pair_idx, axis]))[:, None]
        ).sum(axis=1)
        probabilities.append(
            np.bincount(probe_ranks, minlength=2 * n_axes).cumsum() / n_pairs
        )
    return np.array(probabilities)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.selectExpr(
        "CAST(vec_id AS bigint) AS vec_id",
        "CAST(embedding AS array<double>) AS embedding",
    )
    all_finite_expr = (
        "forall(embedding, value -> coalesce(abs(value) < double('inf'), false))"
    )
    return typed_vectors.filter(
        f"vec_id IS NOT NULL AND {all_finite_expr} AND exists(embedding, value -> value != 0)"
    )


def _partition_and_replicate(
    vectors: DataFrame,
    partition_col: str,
    n_partitions: int,
    replica_col: str,
    n_replicas: int,
) -> DataFrame:
    """Hash-partition vectors by id and replicate them for every partition on the other side of the cogroup."""
    replicated = vectors.selectExpr(
        "*",
        "size(embedding) AS n_values",
        f"CAST(pmod(xxhash64(vec_id), {n_partitions}) AS int) AS {partition_col}",
        f"explode(sequence(0, {n_replicas - 1})) AS {replica_col}",
    )
    # Search is CPU-heavy for its input size, so fix the partition count to stop AQE coalescing small partitions.
    n_tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return replicated.repartition(n_tasks, "n_values", "shard", "block")


def _hash_vectors(
    batches: Iterator[pa.RecordBatch], rotations: Rotations
) -> Iterator[Columns]:
    for batch in batches:
        values, offsets = unpack_list_column(batch["embedding"])
        lengths = np.diff(offsets)
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            vectors = values[concat_ranges(offsets[rows], lengths[rows])].reshape(
                len(rows), length
            )
            buckets = np.stack(
                [
                    axis_scores.argmax(axis=1)
                    for axis_scores in rotations.axis_nearness(vectors)
                ],
                axis=1,
            )
            yield {
                "vec_id": batch["vec_id"].take(rows),
                "embedding": batch["embedding"].take(rows),
                "buckets": build_list_column(
                    buckets.ravel(), np.arange(len(rows) + 1) * rotations.n_tables
                ),
            }


def _search_shard(
    block: pa.Table,
    shard: pa.Table,
    k: int,
    search_factory: Callable[[np.ndarray, np.ndarray], SearchFn],
) -> Iterator[Columns]:
    if not block.num_rows or not shard.num_rows:
        return
    shard = _drop_excess_duplicates(shard.sort_by("vec_id"), k)
    ids = np.asarray(shard["vec_id"])
    vectors = _to_matrix(shard["embedding"])
    search = search_factory(vectors, _to_matrix(shard["buckets"]))
    batch_size = math.ceil(
        _QUERY_VALUES_PER_BATCH / max(vectors.shape[1], k, _MIN_VALUES)
    )
    for batch in block.combine_chunks().to_batches(batch_size):
        shortlist = _Shortlist(
            np.asarray(batch["vec_id"]), _to_matrix(batch["embedding"]), ids, vectors, k
        )
        search(shortlist)
        yield shortlist.reranked()


def _drop_excess_duplicates(shard: pa.Table, k: int) -> pa.Table:
    """Keep the rows for the first ``k`` + 1 ids of each distinct vector. The shard must be sorted by id.

    Identical vectors have the same buckets and scores, so later ids always lose the tie-break.
    """
    ids_by_vector, keep_mask = defaultdict(set), []
    for vec_id, vector in zip(
        shard["vec_id"].to_pylist(), _to_matrix(shard["embedding"])
    ):
        seen_ids = ids_by_vector[vector.tobytes()]
        seen_ids.add(vec_id)
        keep_mask.append(len(seen_ids) <= k + 1)
    return shard if all(keep_mask) else shard.filter(keep_mask)


def _batch_candidate_groups(
    candidate_groups: Iterable[CandidateGroup],
) -> Iterator[list[CandidateGroup]]:
    """Yield batches of about ``_SCORES_PER_BATCH`` pairs, skipping empty groups and splitting large ones."""
    batch, n_pairs = [], 0
    for query_idx, vector_idx in candidate_groups:
        while len(query_idx) and len(vector_idx):
            chunk = vector_idx[: 1 + _SCORES_PER_BATCH // len(query_idx)]
            batch.append((query_idx, chunk))
            vector_idx = vector_idx[len(chunk) :]
            n_pairs = n_pairs + len(query_idx) * len(chunk)
            if n_pairs >= _SCORES_PER_BATCH:
                yield batch
                batch, n_pairs = [], 0
    if batch:
        yield batch


def _expand_candidate_pairs(
    candidate_groups: list[CandidateGroup],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and vector indices of every pair, ordered by group and then by query."""
    query_idx, vector_idx = zip(*candidate_groups)
    n_queries = np.array(list(map(len, query_idx)))
    n_vectors = np.array(list(map(len, vector_idx)))
    starts = np.repeat(lengths_to_offsets(n_vectors)[:-1], n_queries)
    lengths = np.repeat(n_vectors, n_queries)
    return (
        np.repeat(np.concatenate(query_idx), lengths),
        np.concatenate(vector_idx)[concat_ranges(starts, lengths)],
    )


def _update_top_k(top_scores: np.ndarray, rows: np.ndarray, scores: np.ndarray) -> None:
    """Merge scores into ``top_scores`` in place, keeping each row's largest values in ascending order."""
    width = top_scores.shape[1]
    updated_rows, counts = np.unique(rows, return_counts=True)
    scores = scores[np.lexsort((-scores, rows))]
    ranks = concat_ranges(0, counts)
    new_scores = np.full((len(updated_rows), width), -np.inf)
    new_scores[np.arange(width) < counts[:, None]] = scores[ranks < width]
    top_scores[updated_rows] = np.sort(
        np.hstack([top_scores[updated_rows], new_scores])
    )[:, width:]


def _kth_largest(scores: np.ndarray, k: int) -> np.ndarray:
    return (
        np.partition(scores, -k, axis=1)[:, -k]
        if scores.shape[1] >= k
        else np.full(len(scores), -np.inf)
    )


def _to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return unpack_list_column(column)[0].reshape(len(column), -1)


def _row_norms(vectors: np.ndarray) -> np.ndarray:
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)
