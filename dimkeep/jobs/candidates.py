"""Build candidate rows for each dimension from the full extracts, before validation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from dimkeep.functions.logic import any_of, named_struct
from dimkeep.functions.numbers import cast_value
from dimkeep.operators.grouping import aggregate
from dimkeep.operators.skew import salted_join
from dimkeep.operators.verdicts import get_flag_expressions
from dimkeep.plans.dimensions import (
    CHANNELS,
    COUNTRY_COLUMNS,
    COUNTRY_STRING_COLUMNS,
    CUSTOMER_COLUMNS,
    DEMOGRAPHIC_COLUMNS,
)
from dimkeep.plans.spec import TableSpec
from dimkeep.sources.inputs import CHANNEL_SOURCE

MERGED_GENDER = "coalesce(ext_gender, core_gender)"

# Adds a struct column with the given name, holding one flag per violation type for the spec's columns.
Flagger = Callable[[DataFrame, TableSpec, str], DataFrame]


def with_numeric_id(df: DataFrame, column: str) -> DataFrame:
    """Add ``_id``: the ID column cast to its storage type (bigint), or null if it is malformed."""
    return df.selectExpr(
        "*", f"{cast_value(column, dict(df.dtypes)[column], 'bigint')} AS _id"
    )


def build_country_candidates(core: DataFrame) -> DataFrame:
    """Return the customers' distinct countries. Conflicting rows for an ID are kept so validation rejects them."""
    return core.selectExpr(*COUNTRY_COLUMNS).distinct()


def build_channel_candidates(source: DataFrame) -> DataFrame:
    """Return all channels, mapping source columns to dimension columns by position."""
    return source.selectExpr(*CHANNEL_SOURCE.column_names).toDF(*CHANNELS.column_names)


def prepare_core(core: DataFrame) -> DataFrame:
    return core.drop(*COUNTRY_STRING_COLUMNS).withColumnRenamed(
        "cust_gender", "core_gender"
    )


def prepare_extension(extension: DataFrame) -> DataFrame:
    return extension.withColumnRenamed("cust_gender", "ext_gender")


def join_customer_sources(
    core: DataFrame, extension: DataFrame, skew_of: DataFrame | None = None
) -> DataFrame:
    """Left-join core rows to extension rows on the numeric customer ID."""
    left = with_numeric_id(prepare_core(core), "cust_id")
    right = with_numeric_id(prepare_extension(extension), "cust_id")
    skew_keys = None if skew_of is None else with_numeric_id(skew_of, "cust_id")
    return salted_join(left, right.drop("cust_id"), ["_id"], "left", skew_keys).drop(
        "_id"
    )


def select_customer_columns(joined: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select the customer columns from the joined sources. A non-null extension gender takes precedence."""
    merged = joined.selectExpr("*", f"{MERGED_GENDER} AS cust_gender")
    return merged.selectExpr(*CUSTOMER_COLUMNS, *passthrough_columns)


def build_customer_candidates(
    core: DataFrame, extension: DataFrame, skew_of: DataFrame | None = None
) -> DataFrame:
    """Enrich core customers with demographics. Duplicate IDs fan out and are later rejected by validation."""
    return select_customer_columns(join_customer_sources(core, extension, skew_of))


def count_candidates_by_flags(
    core: DataFrame, extension: DataFrame, spec: TableSpec, add_flags: Flagger
) -> DataFrame:
    """Count customer candidates (``n_rows``) per ``_id`` and combination of violation flags (``breaks``).

    Each flag must be an OR of single-column violations. This lets each side be flagged and
    pre-aggregated by ID before the join, so the candidate rows are never materialized.
    """
    core_columns = [
        name for name in spec.column_names if name not in DEMOGRAPHIC_COLUMNS
    ]
    core = add_flags(
        add_flags(core, spec.row_rules_on(*core_columns), "own"),
        spec.row_rules_on("cust_gender"),
        "fallback",
    )
    core = aggregate(
        with_numeric_id(core, "cust_id"), ["_id", "own", "fallback"], n_core="count(*)"
    )
    extension = with_numeric_id(
        add_flags(extension, spec.row_rules_on(*DEMOGRAPHIC_COLUMNS), "added"),
        "cust_id",
    )
    extension = aggregate(
        extension,
        ["_id", "added", "cust_gender IS NOT NULL AS has_gender"],
        n_ext="count(*)",
    )

    joined = core.join(extension, "_id", "left")
    conditions_by_flag = {}
    for struct_column, guard in {
        "own": "true",
        "added": "n_ext IS NOT NULL",
        "fallback": "has_gender IS NOT TRUE",
    }.items():
        for name, flag_expr in get_flag_expressions(joined, struct_column).items():
            conditions_by_flag.setdefault(name, []).append(f"{guard} AND {flag_expr}")
    violation_flags = named_struct(
        {name: any_of(conditions) for name, conditions in conditions_by_flag.items()}
    )
    return joined.selectExpr(
        "_id", f"{violation_flags} AS breaks", "n_core * coalesce(n_ext, 1) AS n_rows"
    )
