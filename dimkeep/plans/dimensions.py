"""The country, customer and channel dimensions.

The customer and channel tables were first declared with constraints that their real source data
violates. Each has a list of stages: the initial definition, then the definition after each schema
change. Loads use the last stage.
"""

from __future__ import annotations

from dimkeep.functions.text import is_in
from dimkeep.plans.spec import (
    AS_OF_PLACEHOLDER,
    CASCADE,
    Check,
    ColumnSpec,
    ForeignKey,
    PrimaryKey,
    TableSpec,
)

# The allowed values and the earliest birth year in the initial table definitions.
GENDERS = ("M", "F", "U")
MARITAL_STATUSES = ("single", "married", "divorced", "widow")
INCOME_LEVELS = ("A", "B", "C", "D", "E", "F", "G", "H")
CHANNEL_CLASSES = ("Direct", "Indirect", "Other")
EARLIEST_BIRTH_YEAR = 1900

COUNTRY_RULE = ForeignKey(
    "FK_CUSTOMER_COUNTRY", "country_id", "country", "country_id", on_update=CASCADE
)
GENDER_RULE = Check("CK_CUSTOMER_GENDER", "cust_gender", is_in("cust_gender", GENDERS))
MARITAL_RULE = Check(
    "CK_CUSTOMER_MARITAL",
    "cust_marital_status",
    is_in("cust_marital_status", MARITAL_STATUSES),
)
INCOME_RULE = Check(
    "CK_CUSTOMER_INCOME", "cust_income_level", is_in("cust_income_level", INCOME_LEVELS)
)
CREDIT_LIMIT_RULE = Check(
    "CK_CUSTOMER_CREDITLIMIT", "cust_credit_limit", "cust_credit_limit >= 0"
)
BIRTH_YEAR_RULE = Check(
    "CK_CUSTOMER_YOB",
    "cust_year_of_birth",
    f"cust_year_of_birth BETWEEN {EARLIEST_BIRTH_YEAR} AND year({AS_OF_PLACEHOLDER})",
)
EMAIL_RULE = Check("CK_CUSTOMER_EMAIL", "cust_email", "cust_email LIKE '%@%'")
CHANNEL_CLASS_RULE = Check(
    "CK_CHANNEL_CLASS", "channel_class", is_in("channel_class", CHANNEL_CLASSES)
)

COUNTRY = TableSpec(
    "country",
    columns=(
        ColumnSpec("country_id", "bigint", required=True),
        ColumnSpec("country_name", width=100, required=True),
        ColumnSpec("country_subregion", width=100, required=True),
        ColumnSpec("country_region", width=100, required=True),
    ),
    constraints=(PrimaryKey("PK_COUNTRY", ("country_id",)),),
)

INITIAL_CUSTOMER = TableSpec(
    "customer",
    columns=(
        ColumnSpec("cust_id", "bigint", required=True),
        ColumnSpec("cust_first_name", width=50, required=True),
        ColumnSpec("cust_last_name", width=50, required=True),
        ColumnSpec("cust_gender", width=1),
        ColumnSpec("cust_main_phone_number", width=25),
        ColumnSpec("cust_email", width=100),
        ColumnSpec("cust_street_address", width=200),
        ColumnSpec("cust_postal_code", width=20),
        ColumnSpec("cust_city", width=100),
        ColumnSpec("cust_state_province", width=100),
        ColumnSpec("country_id", "bigint", required=True),
        ColumnSpec("cust_year_of_birth", "int"),
        ColumnSpec("cust_marital_status", width=20),
        ColumnSpec("cust_income_level", width=20),
        ColumnSpec("cust_credit_limit", "decimal(18,2)"),
    ),
    constraints=(
        PrimaryKey("PK_CUSTOMER", ("cust_id",)),
        COUNTRY_RULE,
        GENDER_RULE,
        MARITAL_RULE,
        INCOME_RULE,
        CREDIT_LIMIT_RULE,
        BIRTH_YEAR_RULE,
        EMAIL_RULE,
    ),
)

# Real income levels are labels such as "C: 24,000 - 32,999", and there are more marital statuses.
_CUSTOMER_WITH_WIDER_INCOME = INITIAL_CUSTOMER.alter_column(
    "cust_income_level", width=50
)
_CUSTOMER_WITHOUT_MARITAL_RULE = _CUSTOMER_WITH_WIDER_INCOME.drop_constraint(
    MARITAL_RULE.name
)
CUSTOMER = _CUSTOMER_WITHOUT_MARITAL_RULE.drop_constraint(INCOME_RULE.name)
CUSTOMER_STAGES = (
    INITIAL_CUSTOMER,
    _CUSTOMER_WITH_WIDER_INCOME,
    _CUSTOMER_WITHOUT_MARITAL_RULE,
    CUSTOMER,
)

INITIAL_CHANNELS = TableSpec(
    "channels",
    columns=(
        ColumnSpec("channel_id", "bigint", required=True),
        ColumnSpec("channels_desc", width=100, required=True),
        ColumnSpec("channel_class", width=20, required=True),
        ColumnSpec("channel_total", width=30),
    ),
    constraints=(PrimaryKey("PK_CHANNELS", ("channel_id",)), CHANNEL_CLASS_RULE),
)

CHANNELS = INITIAL_CHANNELS.drop_constraint(CHANNEL_CLASS_RULE.name)
CHANNEL_STAGES = (INITIAL_CHANNELS, CHANNELS)

COUNTRY_COLUMNS = tuple(COUNTRY.column_names)
COUNTRY_STRING_COLUMNS = tuple(COUNTRY.widths)
CUSTOMER_COLUMNS = tuple(CUSTOMER.column_names)
CUSTOMER_STRING_COLUMNS = tuple(CUSTOMER.widths)

# Customer attributes provided by the demographic sources.
DEMOGRAPHIC_COLUMNS = (
    "cust_gender",
    "cust_year_of_birth",
    "cust_marital_status",
    "cust_income_level",
    "cust_credit_limit",
)

# Checks that restrict categorical columns to a list of allowed values.
VALUE_LIST_RULES = (GENDER_RULE, MARITAL_RULE, INCOME_RULE)
