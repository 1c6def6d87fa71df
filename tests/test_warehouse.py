from pathlib import Path
from types import SimpleNamespace

import pytest

from dimkeep import (
    Check,
    RulesBroken,
    Table,
    TableSpec,
    Warehouse,
    alter,
    insert,
    try_insert,
)
from dimkeep.operators.loading import StagedBatch, insert_with_relaxations
from dimkeep.plans.dimensions import COUNTRY
from dimkeep.sources.files import HadoopFileSystem
from dimkeep.sources.scratch import (
    CHECKPOINT_DIR,
    materialize,
    get_checkpoint_dir,
    short_lived_scratch,
)
from dimkeep.sources.small import create_small_dataframe
from dimkeep.sources.warehouse import ConcurrentModificationError
from tests.support import make_country, tuples, write_table

NUMBERS = TableSpec.of_types("numbers", id="bigint")


def ids(table):
    return sorted(row[0] for row in tuples(table.read()))


def reopen_table(table):
    return Warehouse(table.warehouse.spark, table.warehouse.root).table(table.spec.name)


def countries(spark, *rows):
    return create_small_dataframe(
        spark, [tuple(row.values()) for row in rows], COUNTRY.schema
    )


def test_new_table_is_empty_and_persists_schema_and_constraints(warehouse):
    table = reopen_table(warehouse.create(COUNTRY))
    assert table.spec == COUNTRY
    assert dict(table.read().dtypes) == COUNTRY.types
    assert ids(table) == []
    with pytest.raises(FileExistsError):
        warehouse.create(COUNTRY)
    with pytest.raises(KeyError):
        warehouse.table("unknown")


def test_staged_rows_are_invisible_until_published(spark, warehouse):
    table = warehouse.create(NUMBERS)
    staged = table.stage(spark.range(3))
    assert ids(reopen_table(table)) == []
    table.publish(staged)
    assert ids(reopen_table(table)) == [0, 1, 2]


def test_append_is_idempotent_per_label(spark, warehouse):
    table = warehouse.create(NUMBERS)
    for label in ("a", "a", "b"):
        table.append(spark.range(2), label)
    assert ids(table) == [0, 0, 1, 1]
    assert table.read(without="b").count() == table.read_load("b").count() == 2


def test_replace_is_atomic_and_can_read_from_the_target_table(spark, warehouse):
    table = warehouse.create(NUMBERS, copy_of=spark.range(3))
    snapshot_df = table.read()
    with pytest.raises(Exception, match="out of order"):
        table.replace(
            snapshot_df.selectExpr("IF(id = 2, raise_error('out of order'), id) AS id")
        )
    assert ids(reopen_table(table)) == [0, 1, 2]
    table.replace(snapshot_df.selectExpr("id + 10 AS id", "id AS was"), notes=["was"])
    assert tuples(table.read(notes={"was": "bigint"})) == [(10, 0), (11, 1), (12, 2)]
    assert tuples(reopen_table(table).read()) == [(10,), (11,), (12,)]
    assert tuples(snapshot_df) == [(0,), (1,), (2,)]


def test_copied_table_never_modifies_source_files(spark, warehouse, tmp_path):
    source_path = tmp_path / "numbers.parquet"
    write_table(source_path, NUMBERS, [{"id": 7}])
    original_bytes = source_path.read_bytes()
    table = warehouse.create(NUMBERS, copy_of=str(source_path))
    table.append(spark.range(1))
    assert ids(table) == [0, 7]
    table.replace(spark.range(1))
    assert source_path.read_bytes() == original_bytes


def test_invalid_path_raises_and_creates_no_table(spark, warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        warehouse.create(NUMBERS, copy_of=str(tmp_path / "not-there.parquet"))
    assert warehouse.find("numbers") is None
    with pytest.raises(ValueError, match="pattern"):
        Warehouse(spark, str(tmp_path / "tables[1]"))


def test_stale_writer_raises_concurrent_modification_error(spark, warehouse):
    table = warehouse.create(NUMBERS)
    stale_table = reopen_table(table)
    table.append(spark.range(1))
    with pytest.raises(ConcurrentModificationError):
        stale_table.append(spark.range(1))
    assert ids(reopen_table(table)) == [0]


def test_compaction_preserves_rows_and_latest_label(spark, warehouse):
    table = warehouse.create(NUMBERS)
    for i in range(4):
        table.append(spark.range(i, i + 1), f"load{i}")
    table.compact("id")
    assert (ids(table), len(table.loads)) == ([0, 1, 2, 3], 2)
    assert tuples(table.read_load("load3")) == [(3,)]


def test_route_writes_each_row_to_first_matching_table_exactly_once(spark, warehouse):
    small, huge, fallback = (
        warehouse.create(NUMBERS.renamed(name)) for name in ("small", "huge", "rest")
    )
    for _ in range(2):
        warehouse.route(
            spark.range(4), {small: "id < 2", huge: "id > 99", fallback: "true"}, "once"
        )
    assert (ids(small), ids(huge), ids(fallback)) == ([0, 1], [], [2, 3])


def test_rejected_insert_reports_violations_and_writes_nothing(spark, warehouse):
    table = warehouse.create(COUNTRY)
    insert(table, countries(spark, make_country(1)))
    files_before = sorted(Path(table.folder).rglob("*"))
    with pytest.raises(
        RulesBroken, match=r"2 of 3 rows break NOT_NULL \(1\), PK_COUNTRY \(1\)"
    ):
        insert(
            table,
            countries(
                spark,
                make_country(1),
                make_country(2),
                make_country(3, country_name=None),
            ),
        )
    assert sorted(Path(table.folder).rglob("*")) == files_before


def test_loads_are_written_once_when_directory_rename_is_unsupported(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(HadoopFileSystem, "can_rename_from", lambda fs, other: False)
    monkeypatch.setattr(
        Table, "stage", lambda *_: pytest.fail("the rows were written a second time")
    )
    first = warehouse.create(NUMBERS)
    second = warehouse.create(NUMBERS.renamed("others"))
    insert(first, spark.range(1))
    warehouse.route(spark.range(1, 4), {first: "id < 3", second: "true"}, "routed")
    assert (ids(first), ids(second)) == ([0, 1, 2], [3])
    assert all(first.folder in path for path in first.read().inputFiles())


def test_staged_batch_fails_to_commit_after_concurrent_insert(spark, warehouse):
    table = warehouse.create(COUNTRY)
    stale_batch = StagedBatch(table, countries(spark, make_country(1)))
    insert(table, countries(spark, make_country(1)))
    with pytest.raises(ConcurrentModificationError):
        stale_batch.settle()
    assert ids(table) == [1]


def test_insert_matches_column_names_case_insensitively(spark, warehouse):
    table = warehouse.create(COUNTRY.add_columns(note="string"))
    df = countries(spark, make_country(1))
    insert(table, df.select(*(name.upper() for name in reversed(df.columns))))
    assert tuples(table.read()) == [(*make_country(1).values(), None)]
    assert try_insert(
        table, countries(spark, make_country(2)).drop("country_name")
    ).broken == {"NOT_NULL": 1}
    with pytest.raises(ValueError, match="no column nte"):
        insert(table, df.selectExpr("*", "'' AS nte"))


@pytest.mark.parametrize(
    ("change", "rule"),
    [
        (lambda spec: spec.alter_column("country_name", width=5), "LENGTH"),
        (
            lambda spec: spec.add_columns(code="int").alter_column(
                "code", required=True
            ),
            "NOT_NULL",
        ),
        (
            lambda spec: spec.add_constraint(
                Check("CK_ID", "country_id", "country_id > 1")
            ),
            "CK_ID",
        ),
    ],
)
def test_alter_tightens_constraints_only_if_existing_rows_satisfy_them(
    spark, warehouse, change, rule
):
    table = warehouse.create(COUNTRY, copy_of=countries(spark, make_country(1)))
    with pytest.raises(RulesBroken, match=rule):
        alter(table, change(COUNTRY))
    assert reopen_table(table).spec == COUNTRY
    alter(table, COUNTRY.alter_column("country_name", width=6))
    assert reopen_table(table).spec.widths["country_name"] == 6


def test_rows_conform_to_the_first_spec_that_accepts_them(spark, warehouse):
    table = warehouse.create(COUNTRY)
    wide_spec = COUNTRY.alter_column("country_name", width=200)
    audits = insert_with_relaxations(
        table,
        countries(spark, make_country(1, country_name="L".ljust(150))),
        [wide_spec],
    )
    assert [audit.accepted for audit in audits] == [True, True]
    assert (reopen_table(table).spec, tuples(table.read().select("country_name"))) == (
        wide_spec,
        [("L".ljust(100),)],
    )


def test_relaxing_constraints_reads_no_data(warehouse, tmp_path):
    corrupt_path = tmp_path / "countries.parquet"
    corrupt_path.write_text("made up for the test: not Parquet")
    table = warehouse.create(COUNTRY, copy_of=str(corrupt_path))
    alter(
        table,
        COUNTRY.alter_column("country_name", width=200, required=False).drop_constraint(
            "PK_COUNTRY"
        ),
    )
    assert reopen_table(table).spec.primary_key is None


def test_materialize_writes_to_session_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in path
        for path in materialize(spark.range(2), "test").inputFiles()
    )


def test_short_lived_scratch_deletes_only_its_own_files_on_exit(spark):
    outer_df = materialize(spark.range(2), "test")
    with short_lived_scratch(spark):
        temp_files = materialize(spark.range(2), "test").inputFiles()
    assert temp_files and not any(
        HadoopFileSystem(spark, path).exists(path) for path in temp_files
    )
    assert outer_df.count() == 2


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    assert (
        get_checkpoint_dir(
            SimpleNamespace(sparkContext=context, conf={CHECKPOINT_DIR: "/shared/"})
        )
        == "/shared"
    )
