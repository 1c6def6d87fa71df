"""DuckDB SQL reference queries for the maintenance jobs."""

from dimkeep.jobs import loads_sql, merges_sql
from dimkeep.jobs import rules_sql as rules

_CANDIDATE_COUNTRY_FK_RULE = {
    "FK_CUSTOMER_COUNTRY": "country_id NOT IN (SELECT country_id FROM customers_core WHERE country_id IS NOT NULL)"
    " AND country_id IS NOT NULL"
}
_SYNC_RULES = rules.ROW_RULES | rules.KEY_RULE | _CANDIDATE_COUNTRY_FK_RULE


def _build_sync_actions_query(
    name: str, stored_table: str, key: str, select_list: str
) -> str:
    return f"""
        SELECT '{name}' AS table_name, {key} AS id, bool_or(broken IS NULL) AS was_stored,
               CASE WHEN bool_or(broken <> '') THEN 'invalid'
                    WHEN NOT bool_or(broken IS NULL) THEN 'insert'
                    WHEN count(broken) = 0 THEN 'delete'
                    WHEN count(DISTINCT struct_pack({select_list})) > 1 THEN 'update'
                    ELSE 'keep' END AS action
        FROM (SELECT {select_list}, broken FROM new_{name} UNION ALL SELECT {select_list}, NULL FROM {stored_table})
        GROUP BY {key}"""


SYNC_ACTIONS = f"""
WITH new_country AS ({loads_sql.LOADED_COUNTRIES}),
new_customer AS {rules.with_violations(rules.conform_to_schema(rules.CUSTOMER_CANDIDATES), _SYNC_RULES)},
actions AS (
    {_build_sync_actions_query("country", "stored_countries", "country_id", rules.COUNTRY_SELECT_LIST)}
    UNION ALL {_build_sync_actions_query("customer", "stored_customers", "cust_id", rules.CUSTOMER_SELECT_LIST)}),
decided AS (SELECT *, bool_and(action <> 'invalid') OVER () AS applied FROM actions)
SELECT table_name, id, action, applied, if(applied, action <> 'delete', was_stored) AS present FROM decided
"""

# All valid rows are loaded by step 3, so later steps insert nothing.
MIGRATION_STEPS = f"""
WITH valid AS (
    SELECT coalesce(length(rtrim(cust_income_level, ' ')), 0) AS income_length, cust_email IS NULL AS no_email,
           coalesce({rules.INITIAL_ROW_RULES["CK_CUSTOMER_MARITAL"]}, false) AS unlisted_status,
           coalesce({rules.INITIAL_ROW_RULES["CK_CUSTOMER_INCOME"]}, false) AS unlisted_income
    FROM {rules.with_violations(rules.conform_to_schema("stored_customers"), rules.ROW_RULES)} WHERE broken = ''),
counts AS (
    SELECT count(*) FILTER (NOT unlisted_status AND NOT unlisted_income) AS n_first,
           count(*) FILTER (NOT unlisted_income) AS n_second, count(*) AS n_all,
           count(*) FILTER (income_length > 20) AS n_over_20, count(*) FILTER (income_length > 30) AS n_over_30,
           count(*) FILTER (unlisted_status) AS n_unlisted, count(*) FILTER (no_email) AS n_no_email
    FROM valid),
steps AS (
    SELECT *, unnest(range(9))::INTEGER AS step,
           unnest([0, 0, 0, 0, 0, n_over_20, n_unlisted, n_no_email, n_over_30]) AS n_blocking
    FROM counts)
SELECT step, CASE WHEN step = 4 THEN 'unknown_rule' WHEN n_blocking > 0 THEN 'blocked' ELSE 'applied' END AS outcome,
       n_blocking,
       CASE WHEN step = 8 AND n_over_30 = 0 THEN 30
            WHEN step = 0 OR step >= 5 AND n_over_20 = 0 THEN 20
            ELSE 50 END AS income_width,
       concat_ws(',', 'CK_CUSTOMER_CREDITLIMIT,CK_CUSTOMER_EMAIL,CK_CUSTOMER_GENDER',
                 if(step < 3, 'CK_CUSTOMER_INCOME', NULL),
                 if(step < 2 OR step >= 6 AND n_unlisted = 0, 'CK_CUSTOMER_MARITAL', NULL),
                 'CK_CUSTOMER_YOB') AS checks,
       CASE WHEN step < 2 THEN n_first WHEN step = 2 THEN n_second ELSE n_all END AS n_stored
FROM steps
"""

GUARDED_CUSTOMER_CHANGES = """
WITH at_1 AS (SELECT cust_id FROM stored_customers),
named AS (
    SELECT DISTINCT pair_id, unnest([left_cust_id, right_cust_id]) AS cust_id FROM match_reviews
    WHERE left_cust_id IN (FROM at_1) AND right_cust_id IN (FROM at_1)),
people AS (
    SELECT cust_id, count(pair_id) AS n_reviews,
           cust_id IN (SELECT cust_id FROM customers_core WHERE cust_id IS NOT NULL) AS in_core,
           if(cust_id > 8000000000, cust_id - 8000000000, cust_id) AS lowered
    FROM at_1 LEFT JOIN named USING (cust_id) GROUP BY cust_id),
at_2 AS (FROM people WHERE EXISTS (FROM named)),
at_3 AS (FROM at_2 WHERE in_core OR EXISTS (FROM at_2 WHERE NOT in_core AND n_reviews > 0)),
at_4 AS (FROM at_3 WHERE in_core OR n_reviews > 0),
steps AS (
    SELECT 1 AS step, *, max(n_reviews) OVER () = 0 AS accepted FROM people
    UNION ALL SELECT 2, *, max(n_reviews) OVER () = 0 FROM at_2 WHERE NOT in_core
    UNION ALL SELECT 3, *, true FROM at_3 WHERE NOT in_core AND n_reviews = 0
    UNION ALL SELECT 4, *, (SELECT count(DISTINCT lowered) = count(*) FROM at_4) FROM at_4 WHERE lowered <> cust_id)
SELECT step, cust_id, accepted, CASE WHEN NOT accepted THEN cust_id WHEN step = 4 THEN lowered END AS id_after,
       n_reviews
FROM steps
"""


def _build_totals_query(stage: str, country_table: str, customer_table: str) -> str:
    return f"""
        SELECT '{stage}' AS stage, 'customer' AS table_name, country_name AS label, count(*) AS n_rows,
               coalesce(sum(cust_credit_limit), 0)::DECIMAL(38, 2) AS total_credit
        FROM {customer_table} LEFT JOIN {country_table} USING (country_id) GROUP BY country_name
        UNION ALL SELECT '{stage}', 'country', country_region, count(*), NULL FROM {country_table} GROUP BY ALL"""


TOTALS_BEFORE_AND_AFTER = f"""
WITH countries AS ({merges_sql.MERGED_COUNTRIES}), customers AS ({merges_sql.MERGED_CUSTOMERS})
{_build_totals_query("before", "stored_countries", "stored_customers")}
UNION ALL {_build_totals_query("after", "countries", "customers")}
UNION ALL
SELECT 'after', 'channels', channel_class, count(*), NULL
FROM ({loads_sql.LOADED_CHANNELS}) WHERE loaded GROUP BY channel_class
"""
