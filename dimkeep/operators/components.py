"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from dimkeep.functions.logic import explode_records
from dimkeep.operators.grouping import aggregate
from dimkeep.operators.skew import lookup_join
from dimkeep.sources.scratch import materialize
from dimkeep.sources.small import collect_if_small, create_small_dataframe


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``component`` (minimum node ID) and ``n_nodes`` for each ``node`` in the (``a``, ``b``) edges."""
    roots = find_component_roots(materialize(edges.select("a", "b"), "edges"))
    components = aggregate(roots, ["root"], component="min(node)", n_nodes="count(*)")
    return lookup_join(roots, components, ["root"]).drop("root")


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the (``a``, ``b``) edges to a ``root`` that identifies its component.

    Each iteration merges every node into the lowest-hashing node among itself and its neighbours.
    This shrinks any graph by a constant factor, so a chain of n nodes takes about log n iterations.
    Once few edges remain, they are merged on the driver. ``edges`` should be cheap to scan.
    """
    merge_maps, remaining_edges = [], None
    while remaining_edges is None:
        merge_maps.append(
            materialize(select_merge_targets(edges, seed=len(merge_maps)), "merges")
        )
        edges = materialize(contract_edges(edges, merge_maps[-1]), "edges")
        remaining_edges = collect_if_small(edges)

    roots = create_small_dataframe(
        edges.sparkSession, _union_find(remaining_edges).items(), edges.schema
    ).toDF("node", "root")
    return resolve_roots(merge_maps, roots)


def select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Return the ``target`` that each ``node`` merges into in one iteration."""
    min_hash_endpoint = f"IF(xxhash64(a, {seed}) < xxhash64(b, {seed}), a, b)"
    candidates = edges.selectExpr(
        explode_records(
            {"node": endpoint, "offer": min_hash_endpoint} for endpoint in "ab"
        )
    )
    return aggregate(
        candidates, ["node"], target=f"min_by(offer, xxhash64(offer, {seed}))"
    )


def contract_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    """Replace each endpoint with its merge target, dropping self-loops and duplicate edges."""
    remapped_edges = edges
    for endpoint in ("a", "b"):
        remapped_edges = lookup_join(
            remapped_edges,
            merge_map.toDF(endpoint, f"new_{endpoint}"),
            [endpoint],
            "inner",
            skew_of=edges,
        )
    remaining_edges = remapped_edges.filter("new_a != new_b")
    return remaining_edges.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    ).distinct()


def resolve_roots(merge_maps: Sequence[DataFrame], roots: DataFrame) -> DataFrame:
    """Propagate the final roots back through the merges to get the ``root`` of each original ``node``."""
    for merge_map in reversed(merge_maps):
        joined_df = lookup_join(merge_map, roots.toDF("target", "root"), ["target"])
        roots = materialize(
            joined_df.selectExpr("node", "coalesce(root, target) AS root"), "roots"
        )
    return roots


def _union_find(edges: list[Row]) -> dict:
    """Map each node to its root using union-find with path halving."""
    parent = {node: node for edge in edges for node in edge}

    def find(node: object) -> object:
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in edges:
        parent[find(a)] = find(b)
    return {node: find(node) for node in parent}
