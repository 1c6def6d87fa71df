import json

import pytest

from dimkeep import Validator
from dimkeep.jobs.loads import CUSTOMERS
from dimkeep.jobs.run import JobRun
from dimkeep.jobs.schema_changes import suggest_table_rules
from dimkeep.operators.rule_learning import suggest_rules, build_suggested_spec
from dimkeep.sources.small import create_small_dataframe


def test_suggests_appropriate_rules_for_each_column_type(spark):
    schema = "id bigint, code string, name string, age int, unused string"
    train_df = create_small_dataframe(
        spark,
        [(n, ["it's", "b  ", None][n % 3], f"name {n}", n, None) for n in range(90)],
        schema,
    )
    spec = build_suggested_spec("people", suggest_rules(train_df))
    assert spec.primary_key.columns == ("id",)
    assert spec.required_columns == ["id", "name", "age"]
    assert spec.widths == {"code": 5, "name": 10}
    new_rows = [
        (1000, "b", "a new name", 100, "x"),
        (1001, "B", None, -1, None),
        (1002, None, "n" * 11, 500, None),
    ]
    validated_rows = (
        Validator(spec).judge(create_small_dataframe(spark, new_rows, schema)).collect()
    )
    assert [row.broken for row in validated_rows] == [
        "",
        "CK_AGE,CK_CODE,NOT_NULL",
        "CK_AGE,LENGTH",
    ]


def test_training_rows_satisfy_suggested_rules(spark, awkward_dir):
    train_df = CUSTOMERS.candidates(JobRun(spark, awkward_dir))
    spec = build_suggested_spec("customer", suggest_rules(train_df))
    assert spec.checks and Validator(spec).audit(train_df).accepted


def test_suggested_rules_generalize_to_held_out_customers(spark, data_dir):
    train_df, holdout_df = CUSTOMERS.candidates(
        JobRun(spark, str(data_dir / "sf0.01"))
    ).randomSplit([1.0, 1.0], seed=1)
    audit = Validator(build_suggested_spec("customer", suggest_rules(train_df))).audit(
        holdout_df
    )
    assert audit.n_bad <= 0.01 * audit.n_rows


def test_suggested_rules_cover_cases_missed_by_initial_constraints(spark, data_dir):
    rows = suggest_table_rules(spark, str(data_dir / "sf0.01")).collect()
    rules = {(row.table_name, row.column_name): row for row in rows}
    assert rules["customer", "cust_income_level"].width == 50
    assert "separated" in json.loads(
        rules["customer", "cust_marital_status"].allowed_values
    )
    assert "Mail order" in json.loads(rules["channels", "channel_class"].allowed_values)
    assert json.loads(rules["customer", "cust_gender"].allowed_values) == [
        "F",
        "M",
        "U",
    ]
    assert rules["customer", "cust_credit_limit"].min_value == 0
    assert rules["customer", "cust_year_of_birth"].max_value == 2025
    typos = json.loads(rules["customer", "cust_marital_status"].suspected_slips)
    assert typos["maried"] == "married" and "separated" not in typos


@pytest.mark.parametrize(
    ("tables", "has_rules"), [("awkward_dir", True), ("empty_dir", False)]
)
def test_reports_all_columns_and_suggests_rules_only_for_nonempty_tables(
    spark, request, tables, has_rules
):
    rows = suggest_table_rules(spark, request.getfixturevalue(tables)).collect()
    assert len(rows) == 23
    assert (
        any(row.required or row.width or row.check_predicate for row in rows)
        == has_rules
    )
