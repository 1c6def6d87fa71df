"""Check that approximate jobs stay within their documented error bounds relative to exact counts."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from dimkeep import Warehouse
from dimkeep.jobs import estimates, quality, quality_sql
from dimkeep.operators.key_filter import build_key_filter, probe_key_filter
from dimkeep.operators.sketches import find_frequent_values
from tests.support import query, tuples


@pytest.fixture(params=["sample", "awkward", "empty"])
def source_dir(request, data_dir, awkward_dir, empty_dir):
    return {
        "sample": str(data_dir / "sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }[request.param]


def read_source_rows(source_dir, table):
    return query(source_dir, f"FROM {table}").to_pylist()


def test_distinct_counts_are_within_five_percent(spark, source_dir):
    columns = ["cust_id", *estimates.CONTACT_COLUMNS]
    groups = defaultdict(list, {("all", None, name): [] for name in columns})
    for row in read_source_rows(source_dir, "customer_feed"):
        for name in columns:
            for scope in (("all", None), ("country", row["country_id"])):
                groups[(*scope, name)] += [] if row[name] is None else [row[name]]
    result = tuples(estimates.approx_distinct_profile(spark, source_dir))
    assert Counter(row[:4] for row in result) == {
        (*group, len(values)): 1 for group, values in groups.items()
    }
    for row in result:
        exact_count = len(set(groups[row[:3]]))
        assert abs(row[-1] - exact_count) <= (
            max(0.05 * exact_count, 2) if exact_count else 0
        )


def test_quantiles_are_input_values_within_half_percent_rank_error(spark, source_dir):
    groups = defaultdict(list)
    for row in read_source_rows(
        source_dir,
        "customers_ext WHERE cust_credit_limit NOT NULL ORDER BY cust_credit_limit",
    ):
        groups[row["cust_income_level"]].append(row["cust_credit_limit"])
    result = tuples(estimates.approx_credit_quantiles(spark, source_dir))
    assert len(result) == len(groups) * len(estimates.PERCENTILES)
    for level, percentile, n_rows, limit in result:
        limits = groups[level]
        assert n_rows == len(limits) and limit in limits
        assert 100 * bisect_left(limits, limit) <= (percentile + 0.5) * n_rows
        assert 100 * bisect_right(limits, limit) >= (percentile - 0.5) * n_rows
    assert all(
        row[3] <= next_row[3]
        for row, next_row in zip(result, result[1:])
        if row[0] == next_row[0]
    )


def assert_frequent_values(result, counts, n_rows):
    estimated_counts = {(name, value): estimate for name, value, estimate in result}
    assert {value for value, count in counts.items() if count >= 0.002 * n_rows} <= set(
        estimated_counts
    )
    for value, estimate in estimated_counts.items():
        assert counts[value] >= 0.001 * n_rows >= abs(estimate - counts[value])


def test_frequent_values_include_all_heavy_hitters_and_exclude_rare_values(
    spark, source_dir
):
    feed = read_source_rows(source_dir, "customer_feed")
    columns = ["cust_id", "country_id", *estimates.CONTACT_COLUMNS]
    counts = Counter(
        (name, str(row[name]))
        for row in feed
        for name in columns
        if row[name] is not None
    )
    assert_frequent_values(
        tuples(estimates.approx_frequent_values(spark, source_dir)), counts, len(feed)
    )


def test_frequent_values_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id % 500 = 0 THEN -1 WHEN id % 1001 = 0 THEN -2 WHEN id % 3 = 0 THEN -3 ELSE id END"
    df = spark.range(150_000, numPartitions=3).selectExpr(f"{value_expr} AS x")
    counts = Counter(("x", str(value)) for value in df.toArrow().column(0).to_pylist())
    assert_frequent_values(
        tuples(find_frequent_values(df, ["x"], estimates.FREQUENT_VALUE_SUPPORT)),
        counts,
        150_000,
    )


def test_key_screen_has_no_false_negatives_and_few_false_positives(spark, source_dir):
    stored_ids = {
        row["cust_id"] for row in read_source_rows(source_dir, "stored_customers")
    }
    counts = Counter(
        row["cust_id"]
        for row in read_source_rows(source_dir, "customer_feed WHERE cust_id NOT NULL")
    )
    result = tuples(estimates.approx_stored_key_screen(spark, source_dir))
    assert [row[:2] for row in result] == sorted(counts.items())
    assert all(might_exist for key, _, might_exist in result if key in stored_ids)
    false_positive_flags = [
        might_exist for key, _, might_exist in result if key not in stored_ids
    ]
    assert sum(false_positive_flags) <= max(0.02 * len(false_positive_flags), 10)


def test_saved_key_filter_is_compact_and_reusable(spark, warehouse):
    n_keys = 100_000
    warehouse.save("keys", build_key_filter(spark.range(n_keys), "id"))
    filter_table = Warehouse(spark, warehouse.root).table("keys")
    assert filter_table.size() <= 4 * n_keys
    matched_df = probe_key_filter(
        spark.range(2 * n_keys), "id", filter_table.read(), "suspect"
    ).filter("suspect")
    n_stored, n_false_positives = matched_df.selectExpr(
        f"count_if(id < {n_keys})", f"count_if(id >= {n_keys})"
    ).first()
    assert n_stored == n_keys and n_false_positives < 0.002 * n_keys


def test_sampled_rates_are_within_five_standard_errors(spark, source_dir):
    exact_counts = dict(tuples(query(source_dir, quality_sql.VIOLATIONS_PER_RULE)))
    n_rows = len(read_source_rows(source_dir, "customer_feed"))
    result = tuples(quality.sampled_violation_rates(spark, source_dir))
    assert [row[0] for row in result] == sorted(set(exact_counts) - {"PK_CUSTOMER"})
    for rule, n_total, n_sampled, rate in result:
        assert n_total == n_rows
        assert abs(n_sampled - n_rows / 10) <= 5 * math.sqrt(0.09 * n_rows) + 1
        if n_sampled == 0:
            assert rate is None
            continue
        exact_rate = exact_counts[rule] / n_rows
        assert (
            abs(rate - exact_rate)
            <= 5 * math.sqrt(exact_rate * (1 - exact_rate) / n_sampled) + 5 / n_sampled
        )
