"""DuckDB SQL reference queries for the merge jobs."""

from dimkeep.jobs import rules_sql as rules

MERGED_CUSTOMERS = f"""
WITH winners AS (SELECT {rules.CUSTOMER_SELECT_LIST} FROM {rules.LATEST_VALID_MESSAGES}),
changes AS (FROM winners EXCEPT FROM stored_customers)
SELECT *, if(cust_id IN (SELECT cust_id FROM stored_customers), 'updated', 'inserted') AS action
FROM changes
UNION ALL
SELECT *, 'unchanged' FROM stored_customers ANTI JOIN changes USING (cust_id)
"""

MERGED_COUNTRIES = f"""
WITH tally AS (
    SELECT {rules.COUNTRY_SELECT_LIST}, count(*) AS n_votes
    FROM {rules.VALIDATED_COUNTRY_ROWS} WHERE broken = '' GROUP BY ALL),
winners AS (
    FROM tally QUALIFY row_number() OVER (PARTITION BY country_id ORDER BY n_votes DESC, {rules.COUNTRY_SELECT_LIST}) = 1),
changes AS (SELECT {rules.COUNTRY_SELECT_LIST} FROM winners EXCEPT FROM stored_countries)
SELECT *, CASE WHEN country_id NOT IN (SELECT country_id FROM stored_countries) THEN 'inserted'
               WHEN country_id IN (SELECT country_id FROM changes) THEN 'updated'
               ELSE 'unchanged' END AS action
FROM winners
UNION ALL
SELECT *, 0, 'unchanged' FROM stored_countries ANTI JOIN winners USING (country_id)
"""

_VALID_VALUE_CONDITIONS = {
    "cust_gender": "cust_gender IN ('M', 'F', 'U')",
    "cust_year_of_birth": "cust_year_of_birth BETWEEN 1900 AND 2025",
    "cust_marital_status": "length(cust_marital_status) <= 20",
    "cust_income_level": "length(cust_income_level) <= 50",
    "cust_credit_limit": "cust_credit_limit >= 0",
}
_LATEST_VALID_VALUES = ", ".join(
    f"last({name} ORDER BY changed_at, update_id) FILTER ({condition}) AS {name}"
    for name, condition in _VALID_VALUE_CONDITIONS.items()
)
_PATCHED_COLUMNS = ", ".join(
    f"coalesce(sent.{name}, kept.{name}) AS {name}" for name in _VALID_VALUE_CONDITIONS
)
_CHANGED_COLUMN_COUNT = " + ".join(
    f"(sent.{name} IS NOT NULL AND sent.{name} IS DISTINCT FROM kept.{name})::INTEGER"
    for name in _VALID_VALUE_CONDITIONS
)

PATCHED_DEMOGRAPHICS = f"""
WITH typed AS (
    SELECT * REPLACE ({rules.parse_integer("cust_year_of_birth")} AS cust_year_of_birth,
                      {rules.parse_money("cust_credit_limit")} AS cust_credit_limit)
    FROM {rules.trim_to_widths("demographics_feed", {name: rules.WIDTHS[name] for name in rules.CODED_COLUMNS})}),
sent AS (SELECT cust_id, {_LATEST_VALID_VALUES} FROM typed GROUP BY cust_id)
SELECT cust_id, {_PATCHED_COLUMNS}, {_CHANGED_COLUMN_COUNT} AS n_changed
FROM stored_customers kept LEFT JOIN sent USING (cust_id)
"""

CUSTOMER_VERSIONS = f"""
WITH moments AS (
    SELECT *, struct_pack({rules.CUSTOMER_SELECT_LIST}) AS state FROM {rules.VALIDATED_MESSAGES} WHERE broken = ''
    QUALIFY feed_id = max(feed_id) OVER (PARTITION BY cust_id, changed_at)),
starts AS (
    FROM moments
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY cust_id ORDER BY changed_at))
SELECT {rules.CUSTOMER_SELECT_LIST}, row_number() OVER life AS version, changed_at AS valid_from,
       lead(changed_at) OVER life AS valid_to
FROM starts WINDOW life AS (PARTITION BY cust_id ORDER BY changed_at)
"""

CUSTOMERS_ON_NOVEMBER_FIRST = f"""
WITH delivered AS ({CUSTOMER_VERSIONS}),
all_versions AS (
    FROM delivered
    UNION ALL
    SELECT kept.*, 0, NULL, (SELECT valid_from FROM delivered WHERE cust_id = kept.cust_id AND version = 1)
    FROM stored_customers kept)
FROM all_versions
WHERE coalesce(valid_from <= TIMESTAMPTZ '2025-11-01 00:00:00+00', true)
  AND coalesce(valid_to > TIMESTAMPTZ '2025-11-01 00:00:00+00', true)
"""
