"""Bulk referential actions: deletes that must not orphan rows, and cascading key updates.

Changes arrive as requests, each of which is applied or rejected atomically. Delete requests have
the columns ``request_id`` and ``key``; key updates have ``request_id``, ``old_key`` and ``new_key``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from dimkeep.concurrency import run_concurrently
from dimkeep.functions.logic import explode_records
from dimkeep.operators.components import find_component_roots
from dimkeep.operators.grouping import aggregate, with_sql_columns
from dimkeep.operators.skew import lookup_join
from dimkeep.operators.validation import Validator
from dimkeep.plans.spec import CASCADE, ForeignKey
from dimkeep.sources.scratch import materialize
from dimkeep.sources.shipping import distribute_library
from dimkeep.sources.warehouse import Table

_ROWS_PER_BATCH = 10_000


def count_child_references(
    parent: DataFrame, child: DataFrame, foreign_key: ForeignKey
) -> DataFrame:
    """Return every parent ``key`` with ``n_children``. The child table is aggregated before the join."""
    counts_df = aggregate(child, [f"{foreign_key.column} AS key"], n="count(*)")
    parent_keys_df = parent.selectExpr(f"{foreign_key.parent_column} AS key")
    return parent_keys_df.join(counts_df, "key", "left").selectExpr(
        "key", "coalesce(n, 0) AS n_children"
    )


def validate_deletes(
    requests_df: DataFrame, reference_counts_df: DataFrame
) -> DataFrame:
    """Return ``found``, ``n_children``, ``accepted`` and whether the key ``remains``, per request and key.

    A request is accepted if none of its keys has child rows. Null and unknown keys never block a request.
    """
    requested_keys_df = (
        requests_df.select("request_id", "key")
        .distinct()
        .join(reference_counts_df, "key", "left")
    )
    outcomes_df = aggregate(
        requested_keys_df, ["request_id"], accepted="coalesce(max(n_children), 0) = 0"
    )
    validated_df = requested_keys_df.join(outcomes_df, "request_id")
    delete_flags_df = aggregate(validated_df, ["key"], deleted="bool_or(accepted)")
    return validated_df.join(delete_flags_df, "key", "left").selectExpr(
        "request_id",
        "key",
        "n_children IS NOT NULL AS found",
        "coalesce(n_children, 0) AS n_children",
        "accepted",
        "n_children IS NOT NULL AND NOT deleted AS remains",
    )


def validate_rekeys(requests_df: DataFrame, parent_keys_df: DataFrame) -> DataFrame:
    """Validate each request independently against the parent's ``key`` values and return its ``outcome``.

    The outcome is the first match among null_id, repeated_old_id, key_collision and accepted. A request's
    updates apply simultaneously, so swaps and cycles are valid; an unknown old key is a no-op.
    """
    key_updates_df = requests_df.join(
        parent_keys_df.selectExpr("key AS old_key"), "old_key", "left_semi"
    )
    deltas_df = key_updates_df.selectExpr(
        "request_id",
        explode_records(
            [{"key": "old_key", "gain": -1}, {"key": "new_key", "gain": 1}]
        ),
    )
    collisions_df = (
        aggregate(deltas_df, ["request_id", "key"], gain="sum(gain)")
        .join(parent_keys_df.selectExpr("key", "1 AS held"), "key", "left")
        .where("coalesce(held, 0) + gain > 1")
        .selectExpr("request_id", "'key_collision' AS collision")
        .distinct()
    )
    return (
        _flag_malformed_requests(requests_df)
        .join(collisions_df, "request_id", "left")
        .selectExpr("request_id", "coalesce(fault, collision, 'accepted') AS outcome")
    )


@dataclass(frozen=True)
class RekeyPlan:
    """The net effect of a series of rekey requests."""

    key_map: DataFrame
    """The original ``old_key`` and final ``new_key`` of each key that changes."""

    outcomes: DataFrame
    """The ``outcome`` of each ``request_id``."""


def plan_rekeys(requests_df: DataFrame, parent_keys_df: DataFrame) -> RekeyPlan:
    """Evaluate requests in ascending order, each against the keys resulting from earlier accepted ones.

    Malformed requests are filtered out first. The rest form connected components that share no keys. One
    task processes each component in order, in a single pass, with only its keys in memory. The result is
    a single key map, so the tables are rewritten once regardless of the number of requests.
    """
    flagged_df = materialize(
        lookup_join(requests_df, _flag_malformed_requests(requests_df), ["request_id"]),
        "requests",
    )
    valid_df = flagged_df.where("fault IS NULL")
    components_df = find_component_roots(
        valid_df.selectExpr("anchor AS a", "explode(array(old_key, new_key)) AS b")
    )
    components_df = components_df.toDF("old_key", "circle")
    existing_keys_df = components_df.join(
        parent_keys_df.selectExpr("key AS old_key"), "old_key", "left_semi"
    )
    steps_df = lookup_join(
        valid_df.drop("fault", "anchor"), components_df, ["old_key"]
    ).unionByName(existing_keys_df, allowMissingColumns=True)
    # A component's existing keys have a null request id, so they sort before its requests.
    steps_df = steps_df.repartition("circle").sortWithinPartitions(
        "circle", "request_id"
    )

    distribute_library(requests_df.sparkSession)
    output_schema = flagged_df.selectExpr(
        "request_id", "fault AS outcome", "old_key", "new_key"
    ).schema
    results_df = materialize(
        steps_df.mapInArrow(
            partial(_apply_rekey_batches, schema=to_arrow_schema(output_schema)),
            output_schema,
        ),
        "rekeys",
    )
    malformed_df = (
        flagged_df.where("fault IS NOT NULL")
        .selectExpr("request_id", "fault AS outcome")
        .distinct()
    )
    return RekeyPlan(
        results_df.where("old_key != new_key").select("old_key", "new_key"),
        results_df.where("outcome IS NOT NULL")
        .select("request_id", "outcome")
        .union(malformed_df),
    )


def rekey(df: DataFrame, column: str, key_map: DataFrame) -> DataFrame:
    """Remap a key column using ``key_map``, leaving unmapped values unchanged."""
    joined_df = lookup_join(
        df, key_map.selectExpr(f"old_key AS {column}", "new_key AS _new_key"), [column]
    )
    return with_sql_columns(
        joined_df, {column: f"coalesce(_new_key, {column})"}
    ).selectExpr(*df.columns)


def change_keys(parent: Table, key_map: DataFrame) -> None:
    """Update a table's primary keys atomically, or raise ``RulesBroken`` and leave all tables unchanged.

    ``key_map`` has ``old_key`` and ``new_key``. The new keys must be unique. Child rows are updated if
    their foreign key cascades, and keep the previous value in the note column ``old_<column>``;
    otherwise they must not be orphaned. Rows that were already orphaned keep their value.
    """
    warehouse, (key,) = parent.warehouse, parent.spec.primary_key.columns
    key_map = key_map.join(
        parent.read().selectExpr(f"{key} AS old_key"), "old_key", "left_semi"
    )
    rekeyed_dfs = {parent: rekey(parent.read(), key, key_map)}
    for child, foreign_key in warehouse.children_of(parent.spec.name):
        if foreign_key.on_update == CASCADE and foreign_key.parent_column == key:
            child_df = rekeyed_dfs[child] if child in rekeyed_dfs else child.read()
            rekeyed_dfs[child] = rekey(
                child_df.selectExpr(
                    "*", f"{foreign_key.column} AS old_{foreign_key.column}"
                ),
                foreign_key.column,
                key_map,
            )
    Validator(parent.spec.only(key).add_constraint(parent.spec.primary_key)).audit(
        rekeyed_dfs[parent]
    ).require_accepted()

    def rewrite_table(table: Table) -> None:
        table.replace(
            rekeyed_dfs[table],
            notes=[
                name
                for name in rekeyed_dfs[table].columns
                if name not in table.spec.types
            ],
        )

    with warehouse.all_or_none():
        run_concurrently(
            warehouse.spark, *(partial(rewrite_table, table) for table in rekeyed_dfs)
        )


def delete(table: Table, values: DataFrame) -> None:
    """Delete the rows matching ``values``, or raise ``RulesBroken`` and leave all tables unchanged.

    ``values`` has one column, named as in the table. Children of a deleted row are also deleted
    if their foreign key cascades; otherwise the entire delete is rejected.
    """
    warehouse, df = table.warehouse, table.read()
    values = materialize(values.distinct(), "deleted-values")
    to_delete_df = lookup_join(df, values, values.columns, "left_semi")
    if to_delete_df.isEmpty():
        return
    with warehouse.all_or_none():
        table.replace(lookup_join(df, values, values.columns, "left_anti"))
        for child, foreign_key in warehouse.children_of(table.spec.name):
            if foreign_key.on_delete == CASCADE:
                delete(
                    child,
                    to_delete_df.selectExpr(
                        f"{foreign_key.parent_column} AS {foreign_key.column}"
                    ),
                )


def _flag_malformed_requests(requests_df: DataFrame) -> DataFrame:
    """Return each request's ``fault`` (if any, regardless of stored data) and smallest old key as ``anchor``."""
    old_key_stats_df = aggregate(
        requests_df,
        ["request_id", "old_key"],
        n="count(*)",
        has_null="bool_or(old_key IS NULL OR new_key IS NULL)",
    )
    return aggregate(
        old_key_stats_df,
        ["request_id"],
        fault="CASE WHEN bool_or(has_null) THEN 'null_id' WHEN max(n) > 1 THEN 'repeated_old_id' END",
        anchor="min(old_key)",
    )


def _apply_rekey_batches(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    records = (record for batch in batches for record in batch.to_pylist())
    results = (
        result
        for _, component in groupby(records, itemgetter("circle"))
        for result in _apply_rekeys_in_order(component)
    )
    while rows := list(islice(results, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows, schema)


def _apply_rekeys_in_order(records: Iterable[dict]) -> Iterator[dict]:
    """Apply one component's requests in order, tracking the original key of each current key."""
    current_to_original = {}
    for request_id, rows in groupby(records, itemgetter("request_id")):
        if request_id is None:
            current_to_original = {row["old_key"]: row["old_key"] for row in rows}
            continue
        key_updates = {
            row["old_key"]: row["new_key"]
            for row in rows
            if row["old_key"] in current_to_original
        }
        new_keys = set(key_updates.values())
        has_collision = len(new_keys) < len(key_updates) or any(
            key in current_to_original for key in new_keys - set(key_updates)
        )
        if not has_collision:
            current_to_original |= {
                new: current_to_original.pop(old) for old, new in key_updates.items()
            }
        yield {
            "request_id": request_id,
            "outcome": "key_collision" if has_collision else "accepted",
        }
    yield from (
        {"old_key": old, "new_key": new} for new, old in current_to_original.items()
    )
