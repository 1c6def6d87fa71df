"""DuckDB reference queries for the single-rule checks."""

from dimkeep.jobs import rules_sql as rules

_REQUIRED = [
    "cust_id",
    "cust_first_name",
    "cust_last_name",
    *rules.COUNTRY_SELECT_LIST.split(", "),
]
_RAW_FEED_RULES = rules.INITIAL_ROW_RULES | {
    "CK_CUSTOMER_GENDER": "rtrim(cust_gender, ' ') NOT IN ('M', 'F', 'U')"
}


def _build_failures_query(rule_name: str, column: str) -> str:
    return f"""
        SELECT feed_id, '{rule_name}' AS rule_name, cust_id, {column} AS value
        FROM {rules.MESSAGES} WHERE {_RAW_FEED_RULES[rule_name]}"""


MISSING_VALUES = f"""
SELECT feed_id, column_name, batch_id, cust_id
FROM {rules.unpivot(rules.MESSAGES, _REQUIRED, "feed_id, batch_id, cust_id,")} WHERE value IS NULL
"""

LENGTH_VIOLATIONS = rules.union_all(
    f"""SELECT feed_id, '{name}' AS column_name, {width} AS width,
               length(rtrim({name}, ' '))::INTEGER AS actual_length
        FROM {rules.MESSAGES} WHERE actual_length > width"""
    for name, width in (rules.INITIAL_WIDTHS | rules.COUNTRY_WIDTHS).items()
)

KEY_CONFLICTS = """
SELECT cust_id, count(*) AS n_new, (cust_id IN (SELECT cust_id FROM stored_customers))::BIGINT AS n_stored,
       count(*) + (cust_id IN (SELECT cust_id FROM stored_customers))::BIGINT AS n_rows
FROM customer_feed WHERE cust_id IS NOT NULL GROUP BY cust_id
HAVING count(*) > 1 OR cust_id IN (SELECT cust_id FROM stored_customers)
"""

UNKNOWN_COUNTRIES = f"""
SELECT feed_id, cust_id, country_id, country_name
FROM {rules.MESSAGES} WHERE {rules.ROW_RULES["FK_CUSTOMER_COUNTRY"]}
"""

INVALID_GENDERS = _build_failures_query("CK_CUSTOMER_GENDER", "cust_gender")
INVALID_MARITAL_STATUSES = _build_failures_query(
    "CK_CUSTOMER_MARITAL", "cust_marital_status"
)
INVALID_INCOME_LEVELS = _build_failures_query("CK_CUSTOMER_INCOME", "cust_income_level")
INVALID_CREDIT_LIMITS = _build_failures_query(
    "CK_CUSTOMER_CREDITLIMIT", "cust_credit_limit"
)
INVALID_BIRTH_YEARS = _build_failures_query("CK_CUSTOMER_YOB", "cust_year_of_birth")
INVALID_EMAILS = _build_failures_query("CK_CUSTOMER_EMAIL", "cust_email")
DISALLOWED_VALUES = rules.union_all(
    [INVALID_GENDERS, INVALID_MARITAL_STATUSES, INVALID_INCOME_LEVELS]
)

BUSINESS_RULE_FLAGS = f"""
SELECT feed_id, cust_id, cust_credit_limit, cust_year_of_birth, cust_email,
       ({rules.ROW_RULES["CK_CUSTOMER_CREDITLIMIT"]}) IS TRUE AS bad_credit_limit,
       ({rules.ROW_RULES["CK_CUSTOMER_YOB"]}) IS TRUE AS bad_birth_year,
       ({rules.ROW_RULES["CK_CUSTOMER_EMAIL"]}) IS TRUE AS bad_email
FROM {rules.MESSAGES} WHERE bad_credit_limit OR bad_birth_year OR bad_email
"""

OUT_OF_RANGE_BIRTH_YEARS = f"""
SELECT cust_year_of_birth, if(cust_year_of_birth < 1900, 'too_early', 'future') AS reason,
       count(DISTINCT feed_id) AS n_rows
FROM customer_feed WHERE cust_year_of_birth < 1900 OR cust_year_of_birth > {rules.CURRENT_YEAR}
GROUP BY cust_year_of_birth
"""

INVALID_CHANNELS = """
SELECT * EXCLUDE (channel_total) FROM channel_source
WHERE channel_class NOT IN ('Direct', 'Indirect', 'Other')
"""

STORED_VIOLATIONS = f"""
SELECT 'country' AS table_name, rule_name, (SELECT count(*) FROM stored_countries) AS n_rows, n_rows AS n_breaking
FROM ({rules.count_violations_per_rule(rules.trim_to_widths("stored_countries", rules.COUNTRY_WIDTHS), rules.COUNTRY_RULES)})
UNION ALL
SELECT 'customer', rule_name, (SELECT count(*) FROM stored_customers), n_rows
FROM ({rules.count_violations_per_rule(rules.conform_to_schema("stored_customers"), rules.ROW_RULES | rules.KEY_RULE)})
"""

_CAST_FAILURE_CONDITIONS = {
    "cust_id": "cust_id IS NOT NULL AND id IS NULL",
    "cust_year_of_birth": "cust_year_of_birth IS NOT NULL AND born IS NULL",
    "cust_credit_limit": "cust_credit_limit IS NOT NULL AND credit IS NULL",
}

CONVERTED_UPDATES = f"""
SELECT update_id, id AS cust_id_int, born AS cust_year_of_birth, credit AS cust_credit_limit,
       {rules.concat_matching_names(_CAST_FAILURE_CONDITIONS)} AS failed
FROM (SELECT *, TRY_CAST(cust_id AS INTEGER) AS id, {rules.parse_integer("cust_year_of_birth")} AS born,
             {rules.parse_money("cust_credit_limit")} AS credit
      FROM {rules.UPDATES})
"""
