"""Check table contents after running jobs against an already populated target."""

from datetime import datetime

import pytest

from dimkeep import Warehouse
from dimkeep.jobs import checks, maintenance, merges
from dimkeep.jobs.run import JobRun
from dimkeep.plans.dimensions import CUSTOMER, CUSTOMER_COLUMNS
from tests.support import (
    make_country,
    customer,
    make_message,
    query,
    stopping_between_tables,
    read_target_rows,
    tuples,
    write_sources,
)

STORED_TABLES = {
    "stored_countries": [make_country(1), make_country(2)],
    "stored_customers": [customer(1), customer(2, country_id=2)],
}
MARITAL_STATUSES = ("single", "married", "divorced", "widow", "cohabiting", "separated")


def test_interrupted_sync_leaves_no_orphans_and_rerun_is_noop(spark, tmp_path, target):
    sources = write_sources(
        tmp_path,
        **STORED_TABLES,
        customers_core=[customer(1), customer(2, country_id=3)],
    )
    with stopping_between_tables():
        maintenance.sync_dimensions(spark, sources, target)
    for table in ("country", "customer"):
        assert read_target_rows(spark, target, table, "country_id") == [(1,), (3,)]
    assert {
        row.action
        for row in maintenance.sync_dimensions(spark, sources, target).collect()
    } == {"keep"}


def test_rejected_sync_reports_violations_and_leaves_tables_unchanged(
    spark, tmp_path, target
):
    sources = write_sources(
        tmp_path,
        **STORED_TABLES,
        customers_core=[customer(7, country_id=3, cust_email="none")],
    )
    maintenance.sync_dimensions(spark, sources, target)
    assert read_target_rows(spark, target, "sync_rejections") == [
        ("customer", "CK_CUSTOMER_EMAIL", 1)
    ]
    for table in ("country", "customer"):
        assert read_target_rows(spark, target, table, "country_id") == [(1,), (2,)]


def test_views_return_only_current_rows_across_sessions(spark, tmp_path, target):
    session = spark.newSession()
    sources = write_sources(
        tmp_path, **STORED_TABLES, customer_feed=[make_message(1, 1, cust_city="New")]
    )
    table = JobRun(session, sources, target).customers()
    table.warehouse.create_views()
    table.stage(table.read())
    for _ in range(2):
        merges.upsert_customers(session, sources, target)
    statement = "SELECT cust_id, cust_city, country_name FROM customer JOIN country USING (country_id)"
    expected = [(1, "New", "Land 1"), (2, None, "Land 2")]
    assert (
        tuples(session.sql(statement)) == expected
        and session.table("refused_changes").isEmpty()
    )
    assert (
        tuples(maintenance.run_sql(spark.newSession(), target, statement)) == expected
    )


def test_snapshot_returns_stored_rows_before_all_changes_and_merged_rows_after(
    spark, awkward_dir
):
    def get_snapshot(year):
        return tuples(
            merges.customers_as_of(spark, awkward_dir, datetime(year, 1, 1)).select(
                *CUSTOMER_COLUMNS
            )
        )

    assert get_snapshot(1900) == tuples(query(awkward_dir, "FROM stored_customers"))
    assert get_snapshot(2200) == tuples(
        merges.upsert_customers(spark, awkward_dir).drop("action")
    )


def test_standardisation_corrects_typos_and_preserves_valid_statuses(spark, data_dir):
    rows = maintenance.standardise_marital_statuses(
        spark, str(data_dir / "sf0.01")
    ).collect()
    corrections = {
        status[:i] + status[i + 1 :]: status
        for status in MARITAL_STATUSES
        for i in range(len(status))
    }
    corrections |= {f"{status[:3]}.": status for status in MARITAL_STATUSES}
    matches = [
        row.cust_marital_status == corrections[row.old_status]
        for row in rows
        if row.old_status in corrections
    ]
    assert matches and sum(matches) >= 0.95 * len(matches)
    assert not any(row.changed for row in rows if row.old_status in MARITAL_STATUSES)


@pytest.mark.parametrize(
    "statuses",
    [[], [None, "", "  ", ".", "Single ", "single", "sigle", "ÉPOUX", "époux"]],
)
def test_standardisation_adds_category_constraint_and_preserves_other_columns(
    spark, tmp_path, target, statuses
):
    rows = [
        customer(key, cust_marital_status=status, cust_city="Town")
        for key, status in enumerate(statuses)
    ]
    sources = write_sources(tmp_path, stored_customers=rows)
    maintenance.standardise_marital_statuses(spark, sources, target)
    categories = [None, "", "", ".", "single", "single", "single", "époux", "époux"][
        : len(statuses)
    ]
    expected = [(key, category, "Town") for key, category in enumerate(categories)]
    assert (
        read_target_rows(
            spark, target, "customer", "cust_id", "cust_marital_status", "cust_city"
        )
        == expected
    )
    assert read_target_rows(spark, target, "marital_categories") == sorted(
        {(category,) for category in categories[1:]}
    )
    assert Warehouse(spark, target).table("customer").spec == CUSTOMER.add_constraint(
        maintenance.MARITAL_CATEGORY_RULE
    )
    assert not any(
        row.n_breaking
        for row in checks.check_stored_dimensions(spark, sources, target).collect()
    )
