"""DuckDB reference queries for the reconciliation jobs."""

from dimkeep.jobs import rules_sql as rules


def _build_join_audit_query(source_pair: str, left: str, right: str) -> str:
    return f"""
        SELECT '{source_pair}' AS source_pair,
               CASE WHEN cust_id IS NULL THEN 'null_id'
                    WHEN r IS NULL THEN 'left_only' WHEN l IS NULL THEN 'right_only'
                    WHEN l = 1 AND r = 1 THEN 'one_to_one' WHEN l = 1 THEN 'one_to_many'
                    WHEN r = 1 THEN 'many_to_one' ELSE 'many_to_many' END AS kind,
               count(cust_id) AS n_ids, coalesce(sum(l), 0)::BIGINT AS n_left,
               coalesce(sum(r), 0)::BIGINT AS n_right,
               coalesce(sum(l * coalesce(r, 1)), 0)::BIGINT AS n_joined
        FROM (SELECT cust_id, count(*) AS l FROM {left} GROUP BY cust_id)
        FULL JOIN (SELECT cust_id, count(*) AS r FROM {right} GROUP BY cust_id) USING (cust_id)
        GROUP BY kind"""


JOIN_AUDIT = rules.union_all(
    [
        _build_join_audit_query("extract", "customers_core", "customers_ext"),
        _build_join_audit_query("feed", "customer_feed", "demographics_feed"),
    ]
)

GENDER_PAIRS = """
SELECT ext.cust_id IS NOT NULL AS matched, core.cust_gender AS core_gender,
       ext.cust_gender AS ext_gender, ifnull(ext.cust_gender, core.cust_gender) AS merged_gender,
       (ext.cust_gender <> core.cust_gender) IS TRUE AS conflict, count(*) AS n_rows
FROM customers_core core LEFT JOIN customers_ext ext USING (cust_id) GROUP BY ALL
"""

_DIFF_CONDITIONS = {
    name: f"offered.{name} IS DISTINCT FROM kept.{name}"
    for name in rules.CUSTOMER_COLUMNS
}

CUSTOMER_DIFFERENCES = f"""
WITH offered AS (
    SELECT *, count(*) OVER (PARTITION BY cust_id) AS n
    FROM {rules.conform_to_schema(rules.CUSTOMER_CANDIDATES)} WHERE cust_id IS NOT NULL),
compared AS (
    SELECT cust_id, {rules.concat_matching_names(_DIFF_CONDITIONS)} AS differing,
           CASE WHEN n > 1 THEN 'ambiguous' WHEN kept.cust_id IS NULL THEN 'source_only'
                WHEN n IS NULL THEN 'stored_only' WHEN differing <> '' THEN 'changed'
                ELSE 'same' END AS status
    FROM offered FULL JOIN stored_customers kept USING (cust_id))
SELECT DISTINCT cust_id, status, if(status = 'changed', differing, '') AS changed_columns FROM compared
"""

CONTROL_TOTALS = f"""
SELECT country_id, count(*) FILTER (offered) AS n_source, count(*) FILTER (NOT offered) AS n_stored,
       coalesce(sum(cust_credit_limit) FILTER (offered), 0)::DECIMAL(38, 2) AS source_credit,
       coalesce(sum(cust_credit_limit) FILTER (NOT offered), 0)::DECIMAL(38, 2) AS stored_credit,
       n_source = n_stored AND source_credit = stored_credit AS balanced
FROM (SELECT *, true AS offered FROM {rules.conform_to_schema(rules.CUSTOMER_CANDIDATES)}
      UNION ALL SELECT *, false FROM stored_customers)
GROUP BY country_id
"""
