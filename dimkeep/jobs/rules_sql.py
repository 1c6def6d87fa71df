"""SQL fragments shared by the jobs' DuckDB reference queries.

The widths and rules are deliberately duplicated here, so that an error in the table
definitions is not masked when a job is compared with its reference query.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

CUSTOMER_COLUMNS = (
    "cust_id cust_first_name cust_last_name cust_gender cust_main_phone_number cust_email "
    "cust_street_address cust_postal_code cust_city cust_state_province country_id "
    "cust_year_of_birth cust_marital_status cust_income_level cust_credit_limit"
).split()
CUSTOMER_SELECT_LIST = ", ".join(CUSTOMER_COLUMNS)
COUNTRY_SELECT_LIST = "country_id, country_name, country_subregion, country_region"
REQUIRED_COLUMNS = ["cust_id", "cust_first_name", "cust_last_name", "country_id"]
CODED_COLUMNS = ("cust_gender", "cust_marital_status", "cust_income_level")

COUNTRY_WIDTHS = {"country_name": 100, "country_subregion": 100, "country_region": 100}
WIDTHS = {
    "cust_first_name": 50,
    "cust_last_name": 50,
    "cust_gender": 1,
    "cust_main_phone_number": 25,
    "cust_email": 100,
    "cust_street_address": 200,
    "cust_postal_code": 20,
    "cust_city": 100,
    "cust_state_province": 100,
    "cust_marital_status": 20,
    "cust_income_level": 50,
}
INITIAL_WIDTHS = WIDTHS | {"cust_income_level": 20}

MESSAGES = "(SELECT DISTINCT * FROM customer_feed)"
UPDATES = "(SELECT DISTINCT * FROM demographics_feed)"
CURRENT_YEAR = "year(timezone('UTC', now()))"

COUNTRY_CANDIDATES = f"(SELECT {COUNTRY_SELECT_LIST} FROM customers_core GROUP BY ALL)"
CUSTOMER_CANDIDATES = f"""(
    SELECT {CUSTOMER_SELECT_LIST} FROM (
        SELECT core.* REPLACE (ifnull(ext.cust_gender, core.cust_gender) AS cust_gender),
               ext.* EXCLUDE (cust_id, cust_gender)
        FROM customers_core core LEFT JOIN customers_ext ext USING (cust_id)))"""


def union_all(selects: Iterable[str]) -> str:
    return "\nUNION ALL ".join(selects)


def unpivot(source: str, columns: Iterable[str], select_prefix: str = "") -> str:
    """Unpivot the source into one (column_name, value) row per source row and column."""
    selects = (
        f"SELECT {select_prefix} '{name}' AS column_name, {name} AS value FROM {source}"
        for name in columns
    )
    return f"({union_all(selects)})"


def any_exceeds_width(widths: Mapping[str, int]) -> str:
    return " OR ".join(f"length({name}) > {width}" for name, width in widths.items())


def trim_to_widths(source: str, widths: Mapping[str, int]) -> str:
    trim_exprs = (
        f"CASE WHEN rtrim({name}[{width + 1}:], ' ') = '' THEN {name}[:{width}] ELSE {name} END AS {name}"
        for name, width in widths.items()
    )
    return f"(SELECT * REPLACE ({', '.join(trim_exprs)}) FROM {source})"


def conform_to_schema(source: str, widths: Mapping[str, int] = WIDTHS) -> str:
    rounded_credit_limit = (
        "CAST(round(cust_credit_limit, 2) AS DECIMAL(18, 2)) AS cust_credit_limit"
    )
    return f"(SELECT * REPLACE ({rounded_credit_limit}) FROM {trim_to_widths(source, widths)})"


def concat_matching_names(conditions: Mapping[str, str]) -> str:
    """Build an expression for the sorted, comma-separated names whose conditions are true."""
    case_exprs = (
        f"CASE WHEN {conditions[name]} THEN '{name}' END" for name in sorted(conditions)
    )
    return f"concat_ws(',', {', '.join(case_exprs)})"


def repeated(key: str) -> str:
    return f"{key} IS NOT NULL AND count(*) OVER (PARTITION BY {key}) > 1"


def with_violations(source: str, rules: Mapping[str, str]) -> str:
    return f"(SELECT *, {concat_matching_names(rules)} AS broken FROM {source})"


def select_rule_names(rules: Iterable[str]) -> str:
    return f"(SELECT unnest({sorted(rules)}) AS rule_name)"


def parse_integer(text: str, data_type: str = "INTEGER") -> str:
    cast = f"TRY_CAST(trim({text}) AS {data_type})"
    return f"CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') THEN {cast} END"


def parse_money(text: str) -> str:
    """Parse a numeric string as DECIMAL(18, 2). Digits past the third decimal place do not affect rounding."""
    truncated = rf"regexp_replace(trim({text}), '(\.[0-9]{{3}})[0-9]+', '\1')"
    cast = (
        f"TRY_CAST(round(TRY_CAST({truncated} AS DECIMAL(38, 3)), 2) AS DECIMAL(18, 2))"
    )
    return rf"CASE WHEN regexp_full_match({text}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *') THEN {cast} END"


# Violation predicate for each rule, evaluated on values conformed to the schema.
ROW_RULES = {
    "NOT_NULL": " OR ".join(f"{name} IS NULL" for name in REQUIRED_COLUMNS),
    "LENGTH": any_exceeds_width(WIDTHS),
    "FK_CUSTOMER_COUNTRY": "country_id IS NOT NULL "
    "AND country_id NOT IN (SELECT country_id FROM stored_countries)",
    "CK_CUSTOMER_GENDER": "cust_gender NOT IN ('M', 'F', 'U')",
    "CK_CUSTOMER_CREDITLIMIT": "cust_credit_limit < 0",
    "CK_CUSTOMER_YOB": "cust_year_of_birth < 1900 OR cust_year_of_birth > 2025",
    "CK_CUSTOMER_EMAIL": "NOT contains(cust_email, '@')",
}
INITIAL_ROW_RULES = ROW_RULES | {
    "LENGTH": any_exceeds_width(INITIAL_WIDTHS),
    "CK_CUSTOMER_MARITAL": "cust_marital_status NOT IN ('single', 'married', 'divorced', 'widow')",
    "CK_CUSTOMER_INCOME": "NOT regexp_full_match(cust_income_level, '[A-H]')",
}
KEY_RULE = {"PK_CUSTOMER": repeated("cust_id")}
STORED_KEY_RULE = {
    "PK_CUSTOMER": f"{repeated('cust_id')} OR cust_id IN (SELECT cust_id FROM stored_customers)"
}
COUNTRY_ROW_RULES = {
    "NOT_NULL": " OR ".join(
        f"{name} IS NULL" for name in COUNTRY_SELECT_LIST.split(", ")
    ),
    "LENGTH": any_exceeds_width(COUNTRY_WIDTHS),
}
COUNTRY_RULES = COUNTRY_ROW_RULES | {"PK_COUNTRY": repeated("country_id")}

VIOLATES_RULE = "list_contains(string_split(broken, ','), rule_name)"
VALIDATED_MESSAGES = with_violations(conform_to_schema(MESSAGES), ROW_RULES)
VALIDATED_COUNTRY_ROWS = with_violations(
    trim_to_widths(MESSAGES, COUNTRY_WIDTHS), COUNTRY_ROW_RULES
)
LATEST_VALID_MESSAGES = f"""(
    SELECT * FROM {VALIDATED_MESSAGES} WHERE broken = ''
    QUALIFY row_number() OVER (PARTITION BY cust_id ORDER BY changed_at DESC, feed_id DESC) = 1)"""


def count_violations_per_rule(source: str, rules: Mapping[str, str]) -> str:
    """Build a query returning (rule_name, n_rows) for each rule, including rules with no violations."""
    violations = f"SELECT unnest(string_split(broken, ',')) AS breach FROM {with_violations(source, rules)}"
    return f"""
        SELECT rule_name, count(breach) AS n_rows
        FROM {select_rule_names(rules)} LEFT JOIN ({violations}) ON breach = rule_name
        GROUP BY rule_name"""
