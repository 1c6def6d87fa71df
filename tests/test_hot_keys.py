"""Check that hot-key join output is balanced across tasks and can be counted without materializing the fan-out."""

import pytest

from dimkeep.jobs import identity, inspection, loads, schema_changes
from dimkeep.operators.skew import find_hot_keys
from dimkeep.settings import BROADCAST_BYTES
from tests.support import customer, settings, tuples, write_sources

N_HOT, N_TASKS = 5000, 8
NO_BROADCAST = {BROADCAST_BYTES.key: 0, "spark.sql.autoBroadcastJoinThreshold": -1}


def assert_evenly_distributed(df, n_rows):
    partition_sizes = [
        n
        for _, n in tuples(
            df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
    ]
    assert sum(partition_sizes) == n_rows
    assert max(partition_sizes) <= 2 * n_rows / N_TASKS


def write_skewed_extracts(folder, n_hot_rows, exact_copies):
    values = ["same" if exact_copies else str(i) for i in range(n_hot_rows)]
    core = [customer(0, cust_city=value) for value in values] + [
        customer(key) for key in range(1, 101)
    ]
    extension = [
        {"cust_id": 0, "cust_income_level": value.ljust(30, "!")} for value in values
    ] + [{"cust_id": 1}]
    return write_sources(folder, customers_core=core, customers_ext=extension)


@pytest.mark.parametrize("changed", [{}, NO_BROADCAST])
@pytest.mark.parametrize("exact_copies", [False, True])
def test_join_is_balanced_with_hot_key_on_both_sides(
    spark, tmp_path, changed, exact_copies
):
    with settings(spark, changed):
        joined_df = inspection.joined_extracts(
            spark, write_skewed_extracts(tmp_path, N_HOT, exact_copies)
        )
        assert_evenly_distributed(joined_df, N_HOT**2 + 100)


@pytest.mark.parametrize("changed", [{}, NO_BROADCAST])
def test_duplicate_pairs_are_balanced_with_same_name_and_postal_code(
    spark, tmp_path, changed
):
    sources = write_sources(
        tmp_path,
        stored_customers=[customer(key, cust_postal_code="1") for key in range(N_HOT)],
    )
    with settings(spark, changed):
        assert_evenly_distributed(
            identity.duplicate_customer_pairs(spark, sources), N_HOT * (N_HOT - 1) // 2
        )


def test_counts_ten_billion_joined_rows_without_materializing_them(spark, tmp_path):
    sources = write_skewed_extracts(tmp_path, 100_000, exact_copies=False)
    assert tuples(
        schema_changes.drop_constraint(spark, sources).filter("n_rows > 0")
    ) == [(rule, 10**10) for rule in ("CK_CUSTOMER_INCOME", "LENGTH", "PK_CUSTOMER")]
    length_violations_df = loads.create_dimensions(spark, sources).filter(
        "n_too_long > 0"
    )
    assert tuples(length_violations_df.select("column_name", "n_too_long")) == [
        ("cust_income_level", 10**10)
    ]


def test_key_with_few_rows_and_high_row_weight_gets_salt_buckets(spark):
    df = spark.range(3000).selectExpr("IF(id < 2000, 0, id) AS key")
    assert find_hot_keys(df, ["key"]) == {}
    salt_buckets = find_hot_keys(df, ["key"], row_weight=100)
    assert list(salt_buckets) == [(0,)] and 8 <= salt_buckets[0,] <= 13
