"""Check query plans for column pruning, predicate pushdown and JVM-only execution."""

import re

import pytest

from dimkeep.jobs import (
    checks,
    identity,
    inspection,
    profiles,
    quality,
    reconciliation,
    schema_changes,
)


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(job):
        result = job(spark, str(data_dir / "sf0.001"))
        capsys.readouterr()
        result.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("job", "n_columns"),
    [
        (inspection.offered_countries, 4),
        (checks.check_primary_key, 1),
        (checks.check_gender, 3),
        (reconciliation.source_join_audit, 1),
        (reconciliation.reconcile_control_totals, 2),
    ],
)
def test_scans_prune_unused_columns(plan_of, job, n_columns):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan_of(job))
    assert max(schema.count(":") for schema in schemas) == n_columns


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (checks.check_not_null, "IsNull(cust_id)"),
        (checks.check_credit_limit, "LessThan(cust_credit_limit,0.00)"),
        (checks.check_birth_year, "GreaterThan(cust_year_of_birth,2025)"),
        (checks.check_business_rules, "Not(StringContains(cust_email,@))"),
        (checks.check_channel_class, "Not(In(channel_class"),
    ],
)
def test_violation_filters_are_pushed_down(plan_of, job, pushed):
    assert pushed in re.search(r"PushedFilters: .*", plan_of(job))[0]


@pytest.mark.parametrize(
    "job",
    [
        quality.daily_quality_trend,
        profiles.domain_drift,
        profiles.discover_dependencies,
        reconciliation.reconcile_customers,
        schema_changes.alter_column,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(plan_of, job):
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython|InPandas|InArrow", plan_of(job)
    )


def test_violation_examples_are_limited_to_five_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 5, Partial", plan_of(quality.violation_examples))


def test_customers_sharing_placeholder_contact_are_limited_before_shuffle(plan_of):
    def build_edges(spark, source_dir):
        return identity.build_contact_edges(
            spark.read.parquet(f"{source_dir}/stored_customers.parquet")
        )

    assert re.search(r"row_number\(\), 21, Partial", plan_of(build_edges))
