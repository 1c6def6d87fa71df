from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from dimkeep import Check, PrimaryKey, TableSpec, Validator
from dimkeep.functions.dates import today
from dimkeep.jobs.run import AS_OF_VARIABLE, JobRun
from dimkeep.operators.validation import flag_stages
from dimkeep.operators.verdicts import tally
from dimkeep.plans.dimensions import (
    CHANNELS,
    CUSTOMER,
    CUSTOMER_STAGES,
    INITIAL_CHANNELS,
)
from dimkeep.sources.inputs import CUSTOMER_FEED, STORED_CUSTOMERS
from dimkeep.sources.small import create_small_dataframe
from tests.support import CLOSING_DATE, make_message, tuples, write_sources

VALIDATION_CASES = [
    ({}, ""),
    (
        {
            "cust_credit_limit": Decimal(0),
            "cust_year_of_birth": 1900,
            "cust_email": "@",
        },
        "",
    ),
    (
        {
            "cust_year_of_birth": 2025,
            "cust_gender": "F  ",
            "cust_first_name": "x" * 50 + " ",
        },
        "",
    ),
    (
        {
            "cust_first_name": "",
            "cust_marital_status": "engaged",
            "cust_income_level": "i" * 50,
        },
        "",
    ),
    ({"cust_last_name": None}, "NOT_NULL"),
    ({"country_id": None}, "NOT_NULL"),
    ({"country_id": 999}, "FK_CUSTOMER_COUNTRY"),
    ({"cust_first_name": "x" * 51}, "LENGTH"),
    ({"cust_gender": ""}, "CK_CUSTOMER_GENDER"),
    ({"cust_gender": "m"}, "CK_CUSTOMER_GENDER"),
    ({"cust_gender": " F"}, "CK_CUSTOMER_GENDER,LENGTH"),
    ({"cust_credit_limit": Decimal("-0.01")}, "CK_CUSTOMER_CREDITLIMIT"),
    ({"cust_year_of_birth": 1899}, "CK_CUSTOMER_YOB"),
    ({"cust_year_of_birth": 2026}, "CK_CUSTOMER_YOB"),
    ({"cust_email": ""}, "CK_CUSTOMER_EMAIL"),
]


def test_reports_each_violation_and_accepts_boundary_values(spark, tmp_path):
    feed = [
        make_message(i, i, **overrides)
        for i, (overrides, _) in enumerate(VALIDATION_CASES)
    ]
    run = JobRun(spark, write_sources(tmp_path, customer_feed=feed), as_of=CLOSING_DATE)
    validated_df = run.validator().judge(run.read(CUSTOMER_FEED))
    assert tuples(validated_df.select("feed_id", "broken")) == list(
        enumerate(rules for _, rules in VALIDATION_CASES)
    )
    assert tuples(validated_df.drop("broken")) == tuples(run.read(CUSTOMER_FEED))


def test_birth_year_check_defaults_as_of_date_to_today(spark, tmp_path, monkeypatch):
    monkeypatch.delenv(AS_OF_VARIABLE)
    feed = [
        make_message(offset, offset, cust_year_of_birth=today().year + offset)
        for offset in (0, 1)
    ]
    sources = write_sources(tmp_path, customer_feed=feed)
    for as_of, n_invalid in (
        (None, 1),
        (date(2000, 1, 1), 2),
        (date(today().year + 1, 1, 1), 0),
    ):
        run = JobRun(spark, sources, as_of=as_of)
        assert run.validator().audit(run.read(CUSTOMER_FEED)).n_bad == n_invalid


def test_null_channel_class_passes_check_constraint_but_violates_not_null(spark):
    df = create_small_dataframe(
        spark, [(1, "Shop", None, None)], INITIAL_CHANNELS.schema
    )
    assert Validator(INITIAL_CHANNELS).audit(df).broken == {"NOT_NULL": 1}


def test_revalidation_overwrites_previous_violations(spark):
    df = Validator(INITIAL_CHANNELS).judge(
        create_small_dataframe(spark, [(1, "Shop", "Web", None)], CHANNELS.schema)
    )
    assert tuples(df.select("broken")) == [("CK_CHANNEL_CLASS",)]
    for validate in (Validator(CHANNELS).judge, Validator(CHANNELS).judge_insert):
        assert tuples(validate(df)) == [(1, "Shop", "Web", None, "")]


def test_audit_counts_match_row_level_violations(spark, awkward_dir):
    run = JobRun(spark, awkward_dir, as_of=CLOSING_DATE)
    feed_df = run.read(CUSTOMER_FEED)
    stored_df = run.read(STORED_CUSTOMERS)
    violations = [
        row.broken
        for row in run.validator()
        .judge_insert(feed_df, stored_df)
        .select("broken")
        .collect()
    ]
    audit = run.validator().audit(feed_df.repartition(5), stored_df)
    assert (audit.n_rows, audit.n_bad) == (len(violations), sum(map(bool, violations)))
    assert audit.broken == Counter(
        rule for rules in violations if rules for rule in rules.split(",")
    )


def test_relaxing_constraints_never_adds_violations(spark, awkward_dir):
    run = JobRun(spark, awkward_dir, as_of=CLOSING_DATE)
    validators = [run.validator(spec) for spec in CUSTOMER_STAGES]
    feed_df = run.read(CUSTOMER_FEED)
    flagged_df, stages = flag_stages(validators, feed_df)
    audits = tally(flagged_df, CUSTOMER, None, stages)
    assert audits == [validator.audit(feed_df) for validator in validators]
    for before, after in zip(audits, audits[1:]):
        assert after.n_bad <= before.n_bad
        assert all(
            n_rows <= before.by_rule[rule] for rule, n_rows in after.by_rule.items()
        )


def test_custom_spec_supports_composite_keys_casts_and_multi_column_checks(spark):
    spec = (
        TableSpec.of_types("stay", room="int", night="int", length="int", type="string")
        .add_constraint(PrimaryKey("PK_STAY", ("room", "night")))
        .add_constraint(Check("CK_ENDS_IN_MONTH", "length", "night + length <= 31"))
    )
    input_rows = [
        ("1", 1, " 3"),
        ("01", 1, "4"),
        ("1", 2, "30"),
        ("2", 2**40, "x"),
        ("3", 1, None),
    ]
    df = create_small_dataframe(
        spark, input_rows, "room string, night bigint, length string"
    )
    expected_violations = ["PK_STAY", "PK_STAY", "CK_ENDS_IN_MONTH", "TYPE", ""]
    validated_df = Validator(spec).judge_insert(df)
    assert set(tuples(validated_df)) == {
        (*row, rules) for row, rules in zip(input_rows, expected_violations)
    }
    assert Validator(spec).audit(df).broken == {
        "CK_ENDS_IN_MONTH": 1,
        "PK_STAY": 2,
        "TYPE": 1,
    }


def test_foreign_key_requires_parent_table():
    with pytest.raises(ValueError, match="without country"):
        Validator(CUSTOMER)
