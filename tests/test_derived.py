from collections import Counter

import pytest

from dimkeep import Warehouse
from dimkeep.jobs import derived, identity
from dimkeep.sources.inputs import CUSTOMERS_CORE
from tests.support import (
    assert_same_rows,
    customer,
    query,
    read_target_rows,
    tuples,
    write_sources,
)


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_joining_city_dimension_restores_source_extract(spark, request, target, tables):
    source_dir = request.getfixturevalue(tables)
    cities_df = derived.extract_city_dimension(spark, source_dir, target)
    city_counts = Counter(
        tuples(
            query(
                source_dir,
                f"SELECT {', '.join(derived.CITY_COLUMNS)} FROM customers_core",
            )
        )
    )
    rows = tuples(cities_df)
    assert {row[1:4]: row[4] for row in rows} == city_counts
    assert len({row[0] for row in rows} - {None}) == len(city_counts)

    restored_df = (
        Warehouse(spark, target)
        .table("customers_by_city")
        .read()
        .join(cities_df, ["city_key"])
    )
    restored_df = restored_df.drop(cities_df.country_id).select(
        *CUSTOMERS_CORE.column_names
    )
    assert_same_rows(restored_df, query(source_dir, "FROM customers_core"))


def test_city_surrogate_keys_are_stable_across_inputs(spark, tmp_path):
    rows = [
        customer(1, cust_city="Åby"),
        customer(2, cust_state_province="Åby"),
        customer(3),
    ]
    dimensions = [
        set(
            tuples(
                derived.extract_city_dimension(
                    spark, write_sources(tmp_path / name, customers_core=core)
                )
            )
        )
        for name, core in (("all", rows), ("some", rows[:0:-1]))
    ]
    assert len(dimensions[1]) == 2 and dimensions[1] < dimensions[0]


def test_city_key_collision_retries_with_new_seed(spark, tmp_path, monkeypatch):
    original_keyed = derived._keyed
    monkeypatch.setattr(
        derived,
        "_keyed",
        lambda df, seed: (
            original_keyed(df, seed) if seed else df.selectExpr("*", "7L AS city_key")
        ),
    )
    sources = write_sources(
        tmp_path, customers_core=[customer(1, cust_city="Åby"), customer(2)]
    )
    assert (
        len(
            {
                row.city_key
                for row in derived.extract_city_dimension(spark, sources).collect()
            }
        )
        == 2
    )


def test_golden_record_uses_single_source_address_and_first_non_null_values(
    spark, tmp_path, target
):
    # The emails and phone numbers are synthetic test data.
    most_complete_fields = {
        "cust_city": "Newtown",
        "cust_gender": "F",
        "cust_marital_status": "",
    }
    rows = [
        customer(
            1,
            cust_email="ada@example.test",
            cust_postal_code="100",
            cust_year_of_birth=1984,
        ),
        customer(
            2,
            cust_email=" ADA@example.test",
            cust_main_phone_number="555-0100",
            **most_complete_fields,
        ),
        customer(3, cust_main_phone_number="(555) 0100", cust_marital_status="single"),
        *(customer(key, cust_email="none@example.test") for key in range(100, 121)),
        *(customer(key, cust_email="family@example.test") for key in range(200, 220)),
    ]
    golden_df = identity.golden_customer_records(
        spark, write_sources(tmp_path, stored_customers=rows), target
    )
    columns = (
        "cust_city",
        "cust_postal_code",
        "cust_year_of_birth",
        "cust_marital_status",
        "n_members",
    )
    assert tuples(golden_df.filter("cust_id = 1").select(*columns)) == [
        ("Newtown", None, 1984, "", 3)
    ]
    cluster_sizes = Counter(
        survivor_id
        for _, survivor_id in read_target_rows(spark, target, "customer_id_map")
    )
    assert cluster_sizes == {1: 3, 200: 20} | dict.fromkeys(range(100, 121), 1)
