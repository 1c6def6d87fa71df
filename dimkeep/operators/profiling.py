"""Exact profiling of columns, keys and joins. Rows are pre-aggregated into value counts first."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations, permutations

from pyspark.sql import DataFrame

from dimkeep.functions.logic import any_null, named_struct, explode_records
from dimkeep.functions.numbers import is_number_type
from dimkeep.functions.text import (
    literal,
    lower_case,
    concat_matching_names,
    required_width,
    is_in,
    exceeds_width,
)
from dimkeep.operators.grouping import (
    aggregate,
    join_null_safe,
    value_counts,
    with_sql_columns,
)
from dimkeep.operators.skew import lookup_join
from dimkeep.plans.spec import TableSpec
from dimkeep.sources.scratch import materialize
from dimkeep.sources.small import create_small_dataframe


def profile_columns(
    rows: DataFrame, columns: Sequence[str], extreme_type: str = "decimal(38,6)"
) -> DataFrame:
    """Return one profile row per ``column_name`` with its ``data_type``, even for empty input.

    All columns get ``n_rows``, ``n_null``, ``n_distinct`` and ``n_seen_once``. String columns also get
    ``n_blank`` and ``max_length``; numeric columns get ``min_value`` and ``max_value`` as ``extreme_type``.
    """
    dtypes = {name: dtype for name, dtype in rows.dtypes if name in columns}
    is_string = is_in(
        "column_name", [name for name in columns if dtypes[name] == "string"]
    )
    is_numeric = is_in(
        "column_name", [name for name in columns if is_number_type(dtypes[name])]
    )
    value_stats_df = value_counts(rows, columns).selectExpr(
        "*",
        f"IF({is_string}, {required_width('value')}, NULL) AS length",
        f"IF({is_numeric}, CAST(value AS {extreme_type}), NULL) AS number",
    )
    profile_df = aggregate(
        value_stats_df,
        ["column_name"],
        n_rows="sum(n_rows)",
        n_null="sum(n_rows) FILTER (WHERE value IS NULL)",
        n_distinct="count(value)",
        n_seen_once="count(value) FILTER (WHERE n_rows = 1)",
        n_blank="sum(n_rows) FILTER (WHERE length = 0)",
        max_length="max(length)",
        min_value="min(number)",
        max_value="max(number)",
    )
    columns_df = create_small_dataframe(
        rows.sparkSession, dtypes.items(), "column_name string, data_type string"
    )
    return columns_df.join(profile_df, "column_name", "left").selectExpr(
        "column_name",
        "data_type",
        *_coalesce_to_zero("n_rows", "n_null", "n_distinct", "n_seen_once"),
        "IF(data_type = 'string', coalesce(n_blank, 0), NULL) AS n_blank",
        "max_length",
        "min_value",
        "max_value",
    )


def find_normalization_collisions(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find distinct values that collide after lowercasing and trimming trailing spaces."""
    counts_df = value_counts(rows, columns).filter("value IS NOT NULL")
    return aggregate(
        counts_df,
        ["column_name", f"{lower_case('rtrim(value)')} AS folded"],
        n_spellings="count(*)",
        n_rows="sum(n_rows)",
        top_spelling="min(struct(-n_rows, value)).value",
    ).filter("n_spellings > 1")


def profile_functional_dependencies(
    rows: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Measure the functional dependency ``determinant`` -> ``dependent`` for each ordered column pair.

    Rows with a null determinant are excluded, and a null dependent counts as a value. ``n_exceptions`` is
    the minimum number of rows to remove for the dependency to hold. List the highest-cardinality
    column first, because the pairs without it are counted from a coarser aggregate.
    """
    pairs = list(permutations(range(len(columns)), 2))

    def explode_pairs(
        counts_df: DataFrame, index_pairs: list[tuple[int, int]]
    ) -> DataFrame:
        records = (
            {"i": i, "j": j, "a": columns[i], "b": columns[j]} for i, j in index_pairs
        )
        return counts_df.selectExpr("n", explode_records(records))

    fine_counts_df = aggregate(rows, columns, n="count(*)").selectExpr(
        "n", *_cast_to_string(columns)
    )
    stacked_df = explode_pairs(fine_counts_df, [(i, j) for i, j in pairs if i == 0])
    if len(columns) > 2:
        coarse_counts_df = aggregate(rows, columns[1:], n="count(*)").selectExpr(
            "n", *_cast_to_string(columns[1:])
        )
        stacked_df = stacked_df.union(
            explode_pairs(coarse_counts_df, [(i, j) for i, j in pairs if 0 < i < j])
        )
    # Count each value pair once and reuse the count for both directions.
    directed_df = aggregate(stacked_df, ["i", "j", "a", "b"], n="sum(n)").selectExpr(
        "n",
        explode_records(
            [{"i": "i", "j": "j", "given": "a"}, {"i": "j", "j": "i", "given": "b"}]
        ),
    )
    per_value_df = aggregate(
        directed_df.filter("given IS NOT NULL"),
        ["i", "j", "given"],
        n_off="sum(n) - max(n)",
    )
    results_df = aggregate(
        per_value_df,
        ["i", "j"],
        n_values="count(*)",
        n_conflicting="count_if(n_off > 0)",
        n_exceptions="sum(n_off)",
    )
    candidates_df = create_small_dataframe(
        rows.sparkSession,
        [(i, j, columns[i], columns[j]) for i, j in pairs],
        "i int, j int, determinant string, dependent string",
    )
    return candidates_df.join(results_df, ["i", "j"], "left").selectExpr(
        "determinant",
        "dependent",
        *_coalesce_to_zero("n_values", "n_conflicting", "n_exceptions"),
        "coalesce(n_conflicting, 0) = 0 AS holds",
    )


def profile_candidate_keys(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Evaluate each column and column pair as a candidate key by counting nulls and duplicates.

    A value pair can be duplicated only if both of its values are, so single columns are counted
    first and pairs only where duplicates are still possible.
    """
    candidate_keys = [
        *combinations(sorted(columns), 1),
        *combinations(sorted(columns), 2),
    ]
    strings_df = rows.selectExpr(*_cast_to_string(columns))
    # Count each row's null pattern (the names of its null columns) as an extra column to save a scan.
    null_pattern_expr = concat_matching_names(
        {name: f"{name} IS NULL" for name in columns}
    )
    counts_df = value_counts(
        strings_df.selectExpr("*", f"{null_pattern_expr} AS _nulls"),
        [*columns, "_nulls"],
    )
    counts_df = materialize(
        counts_df.filter("column_name = '_nulls' OR value IS NOT NULL AND n_rows > 1"),
        "repeats",
    )
    totals = aggregate(
        counts_df,
        ["column_name", "IF(column_name = '_nulls', value, NULL) AS null_names"],
        n_rows="sum(n_rows)",
        n_surplus="sum(n_rows - 1)",
    ).collect()
    null_patterns = [total for total in totals if total.column_name == "_nulls"]
    duplicate_stats = {
        total.column_name: total for total in totals if total.column_name != "_nulls"
    }
    n_rows = sum(pattern.n_rows for pattern in null_patterns)

    def count_null_rows(names: Sequence[str]) -> int:
        return sum(
            pattern.n_rows
            for pattern in null_patterns
            if set(names) & set(pattern.null_names.split(","))
        )

    duplicate_counts_df = create_small_dataframe(
        rows.sparkSession,
        [
            (candidate_keys.index((name,)), total.n_surplus)
            for name, total in duplicate_stats.items()
        ],
        "test int, n_surplus bigint",
    )
    pairs = {
        index: names
        for index, names in enumerate(candidate_keys)
        if len(names) == 2 and set(names) <= set(duplicate_stats)
    }
    if pairs:
        # The lookup join may shuffle all rows, so it is only worthwhile if it prunes most of them.
        for name in sorted(duplicate_stats):
            if duplicate_stats[name].n_rows + count_null_rows([name]) < n_rows / 2:
                strings_df = _nullify_unlisted_values(
                    strings_df,
                    name,
                    counts_df,
                    skew_of=rows.selectExpr(*_cast_to_string([name])),
                )
        duplicate_counts_df = duplicate_counts_df.union(
            _count_pair_duplicates(strings_df, pairs)
        )

    candidates_df = create_small_dataframe(
        rows.sparkSession,
        [
            (index, ",".join(names), count_null_rows(names))
            for index, names in enumerate(candidate_keys)
        ],
        "test int, key_columns string, n_null_rows bigint",
    )
    key_stats_df = candidates_df.join(duplicate_counts_df, "test", "left").selectExpr(
        "key_columns", *_coalesce_to_zero("n_null_rows", "n_surplus")
    )
    return key_stats_df.selectExpr(
        "key_columns",
        "n_null_rows",
        f"{n_rows} - n_null_rows - n_surplus AS n_distinct",
        "n_surplus",
        "n_null_rows = 0 AND n_surplus = 0 AS is_key",
    )


def audit_left_join(
    left_df: DataFrame, right_df: DataFrame, join_key: str
) -> DataFrame:
    """Compute the cardinality of a left join per ``kind`` of match, without running the join."""
    keys_df = left_df.selectExpr(join_key, "true AS is_left").union(
        right_df.selectExpr(join_key, "false")
    )
    key_counts_df = aggregate(
        keys_df, [join_key], lefts="count_if(is_left)", rights="count_if(NOT is_left)"
    )
    kind_expr = f"""CASE WHEN {join_key} IS NULL THEN 'null_id'
                    WHEN rights = 0 THEN 'left_only'
                    WHEN lefts = 0 THEN 'right_only'
                    ELSE IF(lefts = 1, 'one', 'many') || '_to_' || IF(rights = 1, 'one', 'many')
               END"""
    return aggregate(
        key_counts_df,
        [f"{kind_expr} AS kind"],
        n_ids=f"count({join_key})",
        n_left="sum(lefts)",
        n_right="sum(rights)",
        n_joined=f"sum(lefts * IF({join_key} IS NULL, 1, greatest(rights, 1)))",
    )


def compute_category_drift(
    rows: DataFrame, baseline_df: DataFrame, columns: Sequence[str], period: str
) -> DataFrame:
    """Return ``n_rows``, ``n_new_values`` and ``distance`` from the baseline per ``column_name`` and period.

    The metric is the total variation distance between the two distributions. It equals the sum of the
    increases in relative frequency, so baseline-only values do not need a row in every period.
    """
    counts_df = value_counts(rows, columns, by=[period])
    baseline_counts_df = value_counts(baseline_df, columns).withColumnRenamed(
        "n_rows", "n_known"
    )
    period_totals_df = aggregate(
        counts_df, ["column_name", period], n_period="sum(n_rows)"
    )
    joined_df = join_null_safe(
        counts_df, baseline_counts_df, ["column_name", "value"], "left"
    )
    baseline_frequency = f"try_divide(coalesce(n_known, 0), {baseline_df.count()})"
    deltas_df = joined_df.join(period_totals_df, ["column_name", period]).selectExpr(
        "*", f"n_rows / n_period - {baseline_frequency} AS gain"
    )
    return aggregate(
        deltas_df,
        ["column_name", period],
        n_rows="sum(n_rows)",
        n_new_values="count(value) FILTER (WHERE n_known IS NULL)",
        distance="IF(count(gain) > 0, least(sum(greatest(gain, 0)), 1), NULL)",
    )


def flag_misfits(rows: DataFrame, spec: TableSpec, name: str) -> DataFrame:
    """Add a struct that flags NOT NULL and maximum length violations for each column."""
    flags = {}
    for column in spec.columns:
        flags[f"missing_{column.name}"] = (
            f"{column.name} IS NULL" if column.required else "false"
        )
        flags[f"too_long_{column.name}"] = (
            exceeds_width(column.name, column.width) if column.width else "false"
        )
    return rows.selectExpr("*", f"{named_struct(flags)} AS {name}")


def count_column_violations(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per table column with the violation counts ``n_missing`` and ``n_too_long``.

    Each input row represents ``n_rows`` rows and holds their :func:`flag_misfits` flags in ``breaks``.
    """
    records = (
        {
            "table_name": literal(spec.name),
            "position": position,
            "column_name": literal(column.name),
            "data_type": literal(column.data_type),
            "width": column.width or "CAST(NULL AS int)",
            "required": column.required,
            "n_missing": f"coalesce(sum(IF(breaks.missing_{column.name}, n_rows, 0)), 0)",
            "n_too_long": f"coalesce(sum(IF(breaks.too_long_{column.name}, n_rows, 0)), 0)",
        }
        for position, column in enumerate(spec.columns, start=1)
    )
    return rows.selectExpr(explode_records(records))


def count_blocking_rows(
    rows: DataFrame, columns: Sequence[str], widths: Sequence[int]
) -> DataFrame:
    """Count the rows that would violate each combination of ``column_name``, ``width`` and ``nullable``."""
    lengths_df = rows.selectExpr(
        *(f"{required_width(name)} AS {name}" for name in columns)
    )
    stacked_df = lengths_df.selectExpr(
        f"posexplode(array({', '.join(columns)})) AS (position, length)"
    )
    histogram_df = aggregate(stacked_df, ["position", "length"], n="count(*)")
    candidates_df = create_small_dataframe(
        rows.sparkSession,
        [
            (position, name, width, nullable)
            for position, name in enumerate(columns)
            for width in widths
            for nullable in (True, False)
        ],
        "position int, column_name string, width int, nullable boolean",
    )
    return aggregate(
        candidates_df.join(histogram_df, "position", "left"),
        ["column_name", "width", "nullable"],
        n_blocking="coalesce(sum(n) FILTER (WHERE coalesce(length > width, NOT nullable)), 0)",
    )


def _nullify_unlisted_values(
    strings_df: DataFrame, name: str, counts_df: DataFrame, skew_of: DataFrame
) -> DataFrame:
    """Set a column to null wherever its value is absent from ``counts_df``."""
    lookup_df = counts_df.filter(f"column_name = {literal(name)}").selectExpr(
        f"value AS {name}", "true AS _listed"
    )
    joined_df = lookup_join(strings_df, lookup_df, [name], skew_of=skew_of)
    return with_sql_columns(joined_df, {name: f"IF(_listed, {name}, NULL)"}).drop(
        "_listed"
    )


def _count_pair_duplicates(
    strings_df: DataFrame, pairs: Mapping[int, Sequence[str]]
) -> DataFrame:
    """Count duplicates beyond the first occurrence as ``n_surplus``, per column pair (indexed by ``test``)."""
    records = (
        {"test": index, "one": first, "two": second}
        for index, (first, second) in pairs.items()
    )
    stacked_df = strings_df.selectExpr(explode_records(records)).filter(
        f"NOT {any_null(['one', 'two'])}"
    )
    return aggregate(
        aggregate(stacked_df, ["test", "one", "two"], n="count(*)"),
        ["test"],
        n_surplus="sum(n - 1)",
    )


def _cast_to_string(columns: Sequence[str]) -> list[str]:
    return [f"CAST({name} AS string) AS {name}" for name in columns]


def _coalesce_to_zero(*columns: str) -> list[str]:
    return [f"coalesce({name}, 0) AS {name}" for name in columns]
