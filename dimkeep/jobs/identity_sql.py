"""Brute-force DuckDB reference queries for the entity resolution jobs."""

from dimkeep.jobs import rules_sql as rules

# DuckDB computes edit distance over bytes, so first map each pair's characters to single-byte codes.
FUZZY_NAME_MATCHES = """
WITH people AS (
    SELECT cust_id, country_id, cust_postal_code,
           string_split(lower(trim(cust_first_name, ' ') || ' ' || trim(cust_last_name, ' ')), '') AS letters
    FROM stored_customers WHERE cust_postal_code <> ''),
pairs AS (
    SELECT a.cust_id AS left_cust_id, b.cust_id AS right_cust_id, a.letters AS one, b.letters AS other,
           list_distinct(a.letters || b.letters) AS alphabet
    FROM people a JOIN people b USING (country_id, cust_postal_code) WHERE a.cust_id < b.cust_id),
measured AS MATERIALIZED (
    SELECT left_cust_id, right_cust_id,
           levenshtein(array_to_string([chr(list_position(alphabet, c)) FOR c IN one], ''),
                       array_to_string([chr(list_position(alphabet, c)) FOR c IN other], ''))::INTEGER AS distance
    FROM pairs)
FROM measured WHERE distance <= 2
"""

IDENTITY_CLUSTERS = """
WITH RECURSIVE contacts AS (
    SELECT cust_id, 'email' AS kind, lower(trim(cust_email, ' ')) AS contact
    FROM stored_customers WHERE contact <> ''
    UNION ALL
    SELECT cust_id, 'phone', regexp_replace(cust_main_phone_number, '[^0-9]', '', 'g') AS contact
    FROM stored_customers WHERE length(contact) >= 7),
personal AS (FROM contacts QUALIFY count(*) OVER (PARTITION BY kind, contact) <= 20),
links AS MATERIALIZED (
    SELECT a.cust_id, b.cust_id AS other FROM personal a JOIN personal b USING (kind, contact)),
reach(cust_id, origin) AS (
    SELECT cust_id, cust_id FROM stored_customers
    UNION
    SELECT other, origin FROM reach JOIN links USING (cust_id) WHERE origin < other)
SELECT cust_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS n_members
FROM reach GROUP BY cust_id
"""

_ADDRESS_COLUMNS = (
    "cust_street_address",
    "cust_postal_code",
    "cust_city",
    "cust_state_province",
    "country_id",
)
_NULL_COUNT = " + ".join(
    f"({name} IS NULL)::INTEGER" for name in rules.CUSTOMER_COLUMNS
)
_SURVIVORSHIP_COLUMNS = ", ".join(
    f"{'first' if name in _ADDRESS_COLUMNS else 'any_value'}({name} ORDER BY n_nulls, cust_id) AS {name}"
    for name in rules.CUSTOMER_COLUMNS[1:]
)

GOLDEN_RECORDS = f"""
SELECT min(cust_id) AS cust_id, {_SURVIVORSHIP_COLUMNS}, count(*) AS n_members
FROM (SELECT *, {_NULL_COUNT} AS n_nulls FROM stored_customers) JOIN ({IDENTITY_CLUSTERS}) USING (cust_id)
GROUP BY cluster_id
"""
