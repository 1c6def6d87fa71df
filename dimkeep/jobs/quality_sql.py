"""DuckDB reference queries for the data quality reports and the repair job."""

from dimkeep.jobs import rules_sql as rules

VIOLATIONS_PER_RULE = rules.count_violations_per_rule(
    rules.conform_to_schema("customer_feed"), rules.ROW_RULES | rules.STORED_KEY_RULE
)

VIOLATION_PATTERNS = f"""
SELECT broken, count(*) AS n_rows, count(DISTINCT batch_id) AS n_batches,
       count(DISTINCT cust_id) AS n_customers,
       count(*) / (SELECT count(DISTINCT feed_id) FROM customer_feed) AS share
FROM {rules.VALIDATED_MESSAGES} GROUP BY broken
"""

RECENT_VIOLATIONS = f"""
SELECT rule_name,
       row_number() OVER (PARTITION BY rule_name ORDER BY received_at DESC, feed_id DESC)::INTEGER AS position,
       feed_id, batch_id, cust_id, received_at, count(*) OVER (PARTITION BY rule_name) AS n_breaking
FROM (SELECT *, unnest(string_split(broken, ',')) AS rule_name
      FROM {rules.VALIDATED_MESSAGES} WHERE broken <> '')
QUALIFY position <= 5
"""

DAILY_VIOLATION_RATES = f"""
WITH days AS MATERIALIZED (
    SELECT timezone('UTC', received_at)::DATE AS received_day, rule_name, count(*) AS n_rows,
           count(*) FILTER ({rules.VIOLATES_RULE}) AS n_breaking
    FROM (SELECT *, unnest({list(rules.ROW_RULES)}) AS rule_name FROM {rules.VALIDATED_MESSAGES})
    GROUP BY ALL)
SELECT today.*, today.n_breaking / today.n_rows AS rate,
       sum(past.n_breaking) / sum(past.n_rows) AS prior_rate,
       (today.n_breaking * sum(past.n_rows) > 2 * sum(past.n_breaking) * today.n_rows) IS TRUE AS alert
FROM days today LEFT JOIN days past
  ON past.rule_name = today.rule_name AND today.received_day - past.received_day BETWEEN 1 AND 7
GROUP BY today.received_day, today.rule_name, today.n_rows, today.n_breaking
"""

_TRIMMED_COLUMNS = ", ".join(f"trim({name}, ' ') AS {name}" for name in rules.WIDTHS)

REPAIRED_ROWS = f"""
WITH trimmed AS (SELECT * REPLACE ({_TRIMMED_COLUMNS}) FROM {rules.VALIDATED_MESSAGES} WHERE broken <> ''),
repaired AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(cust_gender, '[Mm]([Aa][Ll][Ee])?') THEN 'M'
             WHEN regexp_full_match(cust_gender, '[Ff]([Ee][Mm][Aa][Ll][Ee])?') THEN 'F'
             WHEN cust_gender IN ('u', 'U') THEN 'U' END AS cust_gender,
        if(cust_credit_limit >= 0, cust_credit_limit, NULL) AS cust_credit_limit,
        if(cust_year_of_birth BETWEEN 1900 AND 2025, cust_year_of_birth, NULL) AS cust_year_of_birth,
        if(contains(cust_email, '@'), cust_email, NULL) AS cust_email)
    FROM trimmed)
SELECT *, broken_after = '' AS recovered
FROM (SELECT feed_id, {rules.CUSTOMER_SELECT_LIST}, broken AS broken_before,
             {rules.concat_matching_names(rules.ROW_RULES)} AS broken_after
      FROM repaired)
"""
