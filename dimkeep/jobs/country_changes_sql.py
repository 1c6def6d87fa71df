"""DuckDB reference queries for the country delete and rekey jobs."""

_CUSTOMERS_PER_COUNTRY = """(
    SELECT country_id, count(cust_id) AS n
    FROM stored_countries LEFT JOIN stored_customers USING (country_id) GROUP BY country_id)"""

DELETE_OUTCOMES = f"""
WITH judged AS (
    SELECT request_id, country_id, n IS NOT NULL AS found, coalesce(n, 0) AS n_customers,
           max(coalesce(n, 0)) OVER (PARTITION BY request_id) = 0 AS accepted
    FROM (SELECT DISTINCT * FROM country_deletes) LEFT JOIN {_CUSTOMERS_PER_COUNTRY} USING (country_id))
SELECT *, found AND NOT bool_or(accepted) OVER (PARTITION BY country_id) AS remains FROM judged
"""

_REQUESTS = """(
    SELECT request_id, row_number() OVER (ORDER BY request_id) AS turn,
           list(old_country_id ORDER BY old_country_id) AS olds,
           list(new_country_id ORDER BY old_country_id) AS news,
           CASE WHEN count(old_country_id) + count(new_country_id) < 2 * count(*) THEN 'null_id'
                WHEN count(DISTINCT old_country_id) < count(*) THEN 'repeated_old_id' END AS fault
    FROM country_rekeys GROUP BY request_id)"""
_STORED_IDS = (
    "(SELECT coalesce(list(country_id ORDER BY country_id), []) FROM stored_countries)"
)
_REKEYED_IDS = "[coalesce(news[list_position(olds, id)], id) FOR id IN ids]"

REKEYED_CUSTOMERS = f"""
WITH RECURSIVE replay(turn, ids) AS (
    SELECT 0::BIGINT, {_STORED_IDS}
    UNION ALL
    SELECT request.turn, if(fault IS NULL AND list_unique({_REKEYED_IDS}) = len(ids), {_REKEYED_IDS}, ids)
    FROM replay JOIN {_REQUESTS} request ON request.turn = replay.turn + 1),
moves AS (
    SELECT unnest(arg_min(ids, turn)) AS country_id, unnest(arg_max(ids, turn)) AS new_id FROM replay),
customers AS (
    SELECT cust_id, country_id AS old_country_id, coalesce(new_id, country_id) AS new_id
    FROM stored_customers LEFT JOIN moves USING (country_id)),
countries AS (SELECT new_id, country_name FROM stored_countries JOIN moves USING (country_id))
SELECT cust_id, old_country_id, new_id AS country_id, country_name
FROM customers LEFT JOIN countries USING (new_id)
"""

REKEY_OUTCOMES = f"""
WITH judged AS (
    SELECT request_id,
           coalesce(fault, if(list_unique({_REKEYED_IDS}) < len(ids), 'key_collision', 'accepted')) AS outcome
    FROM (SELECT *, {_STORED_IDS} AS ids FROM {_REQUESTS})),
moved AS (
    SELECT request_id, 'accepted' AS outcome, n
    FROM country_rekeys JOIN {_CUSTOMERS_PER_COUNTRY} ON country_id = old_country_id AND country_id <> new_country_id)
SELECT request_id, outcome, count(n) AS n_countries, coalesce(sum(n), 0)::BIGINT AS n_customers
FROM judged LEFT JOIN moved USING (request_id, outcome) GROUP BY request_id, outcome
"""
