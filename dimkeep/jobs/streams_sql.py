"""DuckDB reference queries for the streaming jobs' results after the feeds are fully processed."""

from dimkeep.jobs import rules_sql as rules

_MICROS_PER_HOUR = 3_600_000_000

ROUTED_ROWS = f"""
SELECT feed_id, cust_id, broken, if(broken = '', 'clean', 'quarantine') AS destination
FROM {rules.VALIDATED_MESSAGES}
"""

CURRENT_CUSTOMERS = f"""
WITH winners AS (SELECT {rules.CUSTOMER_SELECT_LIST}, feed_id, changed_at FROM {rules.LATEST_VALID_MESSAGES})
FROM winners
UNION ALL
SELECT *, NULL, NULL FROM stored_customers ANTI JOIN winners USING (cust_id)
"""

COUNTRY_VARIANTS = f"""
WITH variants AS (
    SELECT {rules.COUNTRY_SELECT_LIST}, broken, count(*) AS n_rows, min(received_at) AS first_seen,
           first(feed_id ORDER BY received_at, feed_id) AS first_feed_id
    FROM {rules.VALIDATED_COUNTRY_ROWS} GROUP BY ALL)
SELECT {rules.COUNTRY_SELECT_LIST}, n_rows, first_feed_id,
       CASE WHEN broken <> '' THEN 'invalid'
            WHEN is_stored THEN 'stored'
            WHEN country_id NOT IN (SELECT country_id FROM stored_countries)
             AND row_number() OVER (PARTITION BY country_id, broken ORDER BY first_seen, first_feed_id) = 1
            THEN 'inserted' ELSE 'conflict' END AS status
FROM variants LEFT JOIN (SELECT *, true AS is_stored FROM stored_countries) USING ({rules.COUNTRY_SELECT_LIST})
"""

HOURLY_QUALITY = f"""
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', changed_at))) AS window_start,
       count(*) FILTER (NOT late) AS n_on_time, count(*) FILTER (late) AS n_late,
       count(*) FILTER (NOT late AND broken <> '') AS n_invalid,
       n_invalid / nullif(n_on_time, 0) AS invalid_rate
FROM (SELECT *, epoch_us(received_at) - epoch_us(changed_at) > {72 * _MICROS_PER_HOUR} AS late
      FROM {rules.VALIDATED_MESSAGES})
GROUP BY window_start
"""

INSERT_OUTCOMES = f"""
WITH judged AS (
    SELECT feed_id, cust_id, broken, cust_id IN (SELECT cust_id FROM stored_customers) AS is_stored,
           first(feed_id) OVER (PARTITION BY cust_id, broken ORDER BY received_at, feed_id) AS holder
    FROM {rules.VALIDATED_MESSAGES})
SELECT feed_id, cust_id,
       CASE WHEN broken <> '' THEN 'invalid' WHEN is_stored THEN 'stored_key'
            WHEN holder <> feed_id THEN 'repeated_key' ELSE 'inserted' END AS verdict,
       if(verdict = 'repeated_key', holder, NULL) AS holder_feed_id
FROM judged
"""

_MERGED_COLUMNS = ", ".join(
    f"coalesce(sent.{name}, feed.{name}) AS {name}" for name in rules.CODED_COLUMNS
)

ROWS_WITH_DEMOGRAPHICS = f"""
SELECT feed_id, update_id, feed.cust_id, {_MERGED_COLUMNS}
FROM {rules.MESSAGES} feed LEFT JOIN {rules.UPDATES} sent
  ON sent.cust_id = feed.cust_id
 AND epoch_us(sent.changed_at) BETWEEN epoch_us(feed.changed_at) AND epoch_us(feed.changed_at) + {24 * _MICROS_PER_HOUR}
"""
