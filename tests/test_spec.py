import json
from datetime import date

import pytest

from dimkeep import Check, ColumnSpec, PrimaryKey, TableSpec
from dimkeep.plans.dimensions import (
    BIRTH_YEAR_RULE,
    CHANNEL_STAGES,
    COUNTRY,
    CUSTOMER,
    CUSTOMER_STAGES,
    INITIAL_CUSTOMER,
)


@pytest.mark.parametrize("spec", [COUNTRY, *CUSTOMER_STAGES, *CHANNEL_STAGES])
def test_spec_round_trips_through_json(spec):
    assert TableSpec.from_dict(json.loads(json.dumps(spec.to_dict()))) == spec


def test_final_customer_spec_relaxes_initial_spec():
    assert CUSTOMER.widths == INITIAL_CUSTOMER.widths | {"cust_income_level": 50}
    assert CUSTOMER.dropped_from(CUSTOMER_STAGES[1]) == {
        "CK_CUSTOMER_MARITAL",
        "CK_CUSTOMER_INCOME",
    }
    assert CUSTOMER.dropped_from(INITIAL_CUSTOMER) is None


def test_alter_column_preserves_unspecified_attributes():
    widened_spec = CUSTOMER.alter_column("cust_first_name", width=80)
    assert widened_spec.column("cust_first_name") == ColumnSpec(
        "cust_first_name", width=80, required=True
    )
    assert (
        widened_spec.alter_column("cust_first_name", required=False).widths[
            "cust_first_name"
        ]
        == 80
    )
    assert CUSTOMER.widths["cust_first_name"] == 50


def test_check_predicate_uses_run_date():
    assert BIRTH_YEAR_RULE.holds(date(2031, 2, 3)).endswith("year(DATE '2031-02-03')")


@pytest.mark.parametrize(
    "change",
    [
        lambda: CUSTOMER.drop_constraint("CK_CUSTOMER_MARITAL"),
        lambda: CUSTOMER.alter_column("no_such_column", width=1),
        lambda: CUSTOMER.add_constraint(Check("CK_NEW", "no_such_column", "true")),
    ],
)
def test_unknown_column_or_constraint_raises_key_error(change):
    with pytest.raises(KeyError):
        change()


@pytest.mark.parametrize(
    "change",
    [
        lambda: CUSTOMER.add_columns(CUST_ID="int"),
        lambda: CUSTOMER.add_columns(**{"two words": "int"}),
        lambda: CUSTOMER.add_constraint(BIRTH_YEAR_RULE),
        lambda: CUSTOMER.add_constraint(PrimaryKey("PK_SECOND", ("cust_email",))),
        lambda: CUSTOMER.alter_column("cust_id", width=5),
        lambda: CUSTOMER.renamed("../elsewhere"),
    ],
)
def test_invalid_spec_raises_value_error(change):
    with pytest.raises(ValueError):
        change()
