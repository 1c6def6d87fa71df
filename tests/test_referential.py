import random

import pytest

from dimkeep import (
    CASCADE,
    NO_ACTION,
    ForeignKey,
    PrimaryKey,
    RulesBroken,
    Table,
    TableSpec,
    change_keys,
    delete,
)
from dimkeep.jobs import country_changes
from dimkeep.jobs.run import JobRun
from dimkeep.operators.referential import plan_rekeys
from dimkeep.settings import IN_MEMORY_ROWS
from dimkeep.sources.small import create_small_dataframe
from tests.support import (
    make_country,
    customer,
    settings,
    stopping_between_tables,
    read_target_rows,
    tuples,
    write_sources,
)

TABLES = {
    "stored_countries": [make_country(key) for key in (1, 2, 3, 4)],
    "stored_customers": [
        customer(10, country_id=1),
        customer(20, country_id=2),
        customer(90, country_id=9),
    ],
}


def test_entire_delete_request_is_rejected_if_any_country_is_referenced(
    spark, tmp_path, target
):
    deletes = [
        {"request_id": request_id, "country_id": key}
        for request_id, key in [(1, 3), (2, 4), (2, 1), (3, 9)]
    ]
    country_changes.delete_no_action(
        spark, write_sources(tmp_path, **TABLES, country_deletes=deletes), target
    )
    assert read_target_rows(spark, target, "country", "country_id") == [
        (1,),
        (2,),
        (4,),
    ]
    assert read_target_rows(spark, target, "delete_blockers") == [(2, 1, 10)]
    assert len(read_target_rows(spark, target, "customer")) == 3


def test_key_swap_cascades_to_customers_and_key_collision_is_rejected(
    spark, tmp_path, target
):
    changes = [(1, 1, 2), (1, 2, 1), (2, 1, 7), (2, 3, 4), (3, 9, 8)]
    rekeys = [
        dict(zip(("request_id", "old_country_id", "new_country_id"), row))
        for row in changes
    ]
    country_changes.update_cascade(
        spark, write_sources(tmp_path, **TABLES, country_rekeys=rekeys), target
    )
    assert read_target_rows(spark, target, "rekey_outcomes") == [
        (1, "accepted"),
        (2, "key_collision"),
        (3, "accepted"),
    ]
    assert read_target_rows(spark, target, "customer", "cust_id", "country_id") == [
        (10, 2),
        (20, 1),
        (90, 9),
    ]
    expected_names = [(1, "Land 2"), (2, "Land 1"), (3, "Land 3"), (4, "Land 4")]
    assert (
        read_target_rows(spark, target, "country", "country_id", "country_name")
        == expected_names
    )


def test_key_swap_is_applied_once_after_failure_between_table_writes(
    spark, tmp_path, target, monkeypatch
):
    swap = [
        {"request_id": 1, "old_country_id": old, "new_country_id": 3 - old}
        for old in (1, 2)
    ]
    sources = write_sources(tmp_path, **TABLES, country_rekeys=swap)
    original_publish = Table.publish

    def fail_on_country_replace(table, staged, label=None, replace=False, spans=None):
        if replace and table.spec.name == "country":
            raise OSError("the disk is gone")
        original_publish(table, staged, label, replace, spans)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="the disk is gone"
    ):
        patch.setattr(Table, "publish", fail_on_country_replace)
        country_changes.update_cascade(spark, sources, target)
    for _ in range(2):
        result = country_changes.update_cascade(spark, sources, target).drop(
            "old_country_id"
        )
        assert tuples(result) == [(10, 2, "Land 1"), (20, 1, "Land 2"), (90, 9, None)]
    assert read_target_rows(spark, target, "rekey_outcomes") == [(1, "accepted")]


def test_colliding_key_map_leaves_both_tables_unchanged(spark, tmp_path, target):
    run = JobRun(spark, write_sources(tmp_path, **TABLES), target)
    key_map_df = create_small_dataframe(
        spark, [(1, 2)], "old_key bigint, new_key bigint"
    )
    with pytest.raises(RulesBroken, match="PK_COUNTRY"):
        change_keys(run.customers().warehouse.table("country"), key_map_df)
    assert (run.countries().version, run.customers().version) == (1, 1)


def apply_rekeys_sequentially(rows, keys):
    """Return the original-to-final key mapping and the accepted requests, remapping all keys for each request."""
    current_keys, accepted = list(keys), []
    for request_id in sorted({request_id for request_id, _, _ in rows}):
        changes = [
            (old, new)
            for row_request_id, old, new in rows
            if row_request_id == request_id
        ]
        updated_keys = [dict(changes).get(key, key) for key in current_keys]
        well_formed = len(dict(changes)) == len(changes) and not any(
            None in change for change in changes
        )
        if well_formed and len(set(updated_keys)) == len(updated_keys):
            current_keys = updated_keys
            accepted.append((request_id,))
    return dict(zip(keys, current_keys)), accepted


@pytest.mark.parametrize(
    ("seed", "in_memory_rows"), [(1, 1000), (2, 1000), (3, 1000), (1, 0)]
)
def test_rekey_plan_matches_applying_requests_sequentially(spark, seed, in_memory_rows):
    rng = random.Random(seed)
    keys = range(25)
    ids = [None, *range(50)]
    rows = [(rng.randrange(20), rng.choice(ids), rng.choice(ids)) for _ in range(30)]
    requests_df = create_small_dataframe(
        spark, rows, "request_id bigint, old_key bigint, new_key bigint"
    )
    with settings(spark, {IN_MEMORY_ROWS.key: in_memory_rows}):
        plan = plan_rekeys(requests_df, spark.range(len(keys)).toDF("key"))
    expected_key_map, accepted = apply_rekeys_sequentially(rows, keys)
    assert {key: key for key in keys} | dict(
        tuples(plan.key_map.select("old_key", "new_key"))
    ) == expected_key_map
    assert (
        tuples(plan.outcomes.filter("outcome = 'accepted'").select("request_id"))
        == accepted
    )


def test_interrupted_key_swap_is_not_reapplied_when_another_job_runs_before_retry(
    spark, tmp_path, target
):
    swap = [
        {"request_id": 1, "old_country_id": old, "new_country_id": 3 - old}
        for old in (1, 2)
    ]
    deletes = [{"request_id": 1, "country_id": 3}]
    sources = write_sources(
        tmp_path, **TABLES, country_rekeys=swap, country_deletes=deletes
    )
    with stopping_between_tables():
        country_changes.update_cascade(spark, sources, target)
    country_changes.delete_no_action(spark, sources, target)
    result = country_changes.update_cascade(spark, sources, target).drop(
        "old_country_id"
    )
    assert tuples(result) == [(10, 2, "Land 1"), (20, 1, "Land 2"), (90, 9, None)]
    assert JobRun(spark, sources, target).customers().version == 2


def test_long_rekey_chain_uses_few_spark_jobs(spark):
    requests_df = spark.range(60_000).selectExpr(
        "id AS request_id", "id AS old_key", "id + 1 AS new_key"
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "chain")
    plan = plan_rekeys(requests_df, spark.range(1).toDF("key"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup("chain")) < 60
    assert tuples(plan.key_map) == [(0, 60_000)]
    assert tuples(plan.outcomes.groupBy("outcome").count()) == [("accepted", 60_000)]


def create_shop_tables(spark, warehouse, line_fk_action):
    """Create product, variant and order line tables.

    Product changes cascade to variants. Order lines reference variants with the given referential action.
    """

    def create_table(name, rows, *constraints):
        spec = TableSpec(
            name,
            TableSpec.of_types(name, id="bigint", of="bigint").columns,
            constraints,
        )
        return warehouse.create(
            spec.add_constraint(PrimaryKey("PK", ["id"])),
            create_small_dataframe(spark, rows, spec.schema),
        )

    return (
        create_table("product", [(1, None), (2, None)]),
        create_table(
            "variant",
            [(10, 1), (20, 2)],
            ForeignKey("FK_PRODUCT", "of", "product", "id", CASCADE, CASCADE),
        ),
        create_table(
            "line",
            [(100, 10)],
            ForeignKey(
                "FK_VARIANT", "of", "variant", "id", line_fk_action, line_fk_action
            ),
        ),
    )


def test_no_action_rejects_parent_changes_that_would_orphan_rows(
    spark, warehouse, target
):
    product, variant, _ = create_shop_tables(spark, warehouse, NO_ACTION)
    for change in (
        variant.clear,
        lambda: variant.replace(variant.read().filter("id = 20")),
        lambda: delete(product, spark.range(3)),
        lambda: change_keys(
            variant, spark.sql("SELECT 10L AS old_key, 11L AS new_key")
        ),
    ):
        with pytest.raises(RulesBroken, match="FK_VARIANT"):
            change()
        assert (
            tuples(variant.read())
            == read_target_rows(spark, target, "variant")
            == [(10, 1), (20, 2)]
        )
    delete(product, spark.range(2, 3))
    assert (
        read_target_rows(spark, target, "product"),
        read_target_rows(spark, target, "variant"),
    ) == ([(1, None)], [(10, 1)])


def test_key_update_and_delete_cascade_through_child_tables(spark, warehouse, target):
    product, variant, _ = create_shop_tables(spark, warehouse, CASCADE)
    change_keys(variant, spark.sql("SELECT 10L AS old_key, 11L AS new_key"))
    assert read_target_rows(spark, target, "line") == [(100, 11)]
    delete(product, spark.range(2))
    assert (
        read_target_rows(spark, target, "variant"),
        read_target_rows(spark, target, "line"),
    ) == ([(20, 2)], [])
