"""DuckDB reference queries for the inspection jobs."""

from dimkeep.jobs import rules_sql as rules


def _build_filter_query(column: str, condition: str) -> str:
    return f"SELECT feed_id, cust_id, {column} FROM customer_feed WHERE {condition}"


CORE_EXTRACT = "SELECT * FROM customers_core"
SOURCE_COUNTRIES = f"SELECT * FROM {rules.COUNTRY_CANDIDATES}"
SOURCE_CHANNELS = "SELECT * RENAME (channel_desc AS channels_desc) FROM channel_source"

JOINED_EXTRACTS = """
SELECT core.* EXCLUDE (country_name, country_subregion, country_region) RENAME (cust_gender AS core_gender),
       ext.* EXCLUDE (cust_id) RENAME (cust_gender AS ext_gender)
FROM customers_core core LEFT JOIN customers_ext ext USING (cust_id)
"""

MERGED_GENDERS = f"""
SELECT cust_id, core_gender, ext_gender, ifnull(ext_gender, core_gender) AS cust_gender
FROM ({JOINED_EXTRACTS})
"""

CHANNEL_CLASSES = (
    "SELECT channel_class FROM channel_source GROUP BY ALL ORDER BY ALL NULLS FIRST"
)
CHANNELS_BY_CLASS = (
    "FROM channel_source ORDER BY channel_class NULLS FIRST, channel_id NULLS FIRST"
)

ROWS_WITH_LISTED_GENDER = _build_filter_query(
    "cust_gender", "regexp_full_match(cust_gender, '[MFU]')"
)
ROWS_WITHOUT_GENDER = _build_filter_query("cust_gender", "cust_gender IS NULL")
ROWS_WITH_ALLOWED_GENDER = _build_filter_query(
    "cust_gender", "regexp_full_match(cust_gender, '[MFU]') IS NOT FALSE"
)
ROWS_WITH_CREDIT_LIMIT = _build_filter_query(
    "cust_credit_limit", "NOT cust_credit_limit < 0"
)
ROWS_WITH_VALID_BIRTH_YEAR = _build_filter_query(
    "cust_year_of_birth", f"NOT ({rules.ROW_RULES['CK_CUSTOMER_YOB']})"
)
ROWS_WITH_EMAIL = _build_filter_query("cust_email", "contains(cust_email, '@')")
ROWS_BORN_IN_FUTURE = _build_filter_query(
    "cust_year_of_birth", f"cust_year_of_birth > {rules.CURRENT_YEAR}"
)

AGES_AT_CHANGE = """
SELECT feed_id, cust_id, year(timezone('UTC', changed_at))::INTEGER AS change_year,
       change_year::BIGINT - cust_year_of_birth AS age
FROM customer_feed
"""
