"""Connected components of a document graph, computed entirely on the executors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dimkeep.llm.runtime import Columns, map_groups
from dimkeep.operators.components import (
    contract_edges,
    resolve_roots,
    select_merge_targets,
)
from dimkeep.operators.grouping import aggregate
from dimkeep.operators.skew import lookup_join
from dimkeep.settings import Setting
from dimkeep.sources.scratch import materialize

# Maximum number of edges that one task processes at a time.
EDGES_PER_TASK = Setting("spark.dimkeep.llm.linksPerTask", 1_000_000)


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum node id in each node's component, for nodes 0 to ``n_nodes - 1``."""
    parent = np.arange(n_nodes)
    while (parent[left] != parent[right]).any():
        endpoint_roots = parent[left], parent[right]
        np.minimum.at(parent, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return parent


def label_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` in the (``a``, ``b``) edge list with its ``component``, the minimum connected node id.

    Each distributed round of random contraction shrinks the graph by a constant factor, until the
    remaining edges fit in one task. ``links`` is read twice, so it should be materialized.
    """
    links, merges = links.select("a", "b"), []
    while links.count() > EDGES_PER_TASK.read(links.sparkSession):
        merges.append(
            materialize(select_merge_targets(links, seed=len(merges)), "merges")
        )
        links = materialize(contract_edges(links, merges[-1]), "links")
    roots = map_groups(
        links.selectExpr("0 AS rest", "*").coalesce(1),
        "rest",
        _label_local_components,
        "node bigint, root bigint",
    )
    roots = resolve_roots(merges, materialize(roots, "roots"))
    if not merges:
        return roots.toDF("node", "component")
    labeled = lookup_join(
        roots, aggregate(roots, ["root"], component="min(node)"), ["root"]
    )
    return materialize(labeled.select("node", "component"), "components")


def _label_local_components(links: pa.Table) -> Iterator[Columns]:
    nodes, endpoints = np.unique(
        np.concatenate([links["a"], links["b"]]), return_inverse=True
    )
    yield {
        "node": nodes,
        "root": nodes[find_component_roots(len(nodes), *endpoints.reshape(2, -1))],
    }
