"""DuckDB reference queries for the append jobs."""

from dimkeep.jobs import rules_sql as rules


def _build_append_query(
    target_table: str, key: str, candidates: str, table_rules: dict[str, str]
) -> str:
    new_rows = f"(SELECT * FROM {candidates} ANTI JOIN {target_table} USING ({key}))"
    return f"""
        SELECT *, 'stored' AS origin FROM {target_table}
        UNION ALL
        SELECT * EXCLUDE (broken), 'appended' FROM {rules.with_violations(new_rows, table_rules)}
        QUALIFY bool_and(broken = '') OVER ()"""


COUNTRIES_AFTER_APPEND = _build_append_query(
    "stored_countries",
    "country_id",
    rules.trim_to_widths(rules.COUNTRY_CANDIDATES, rules.COUNTRY_WIDTHS),
    rules.COUNTRY_RULES,
)

CUSTOMERS_AFTER_APPEND = _build_append_query(
    "stored_customers",
    "cust_id",
    rules.conform_to_schema(rules.CUSTOMER_CANDIDATES),
    rules.ROW_RULES | rules.KEY_RULE,
)

BATCH_OUTCOMES = f"""
WITH RECURSIVE batches AS MATERIALIZED (
    SELECT batch_id, count(*) AS n_rows, count(nullif(broken, '')) AS n_invalid,
           CASE WHEN n_invalid > 0 THEN 'invalid_rows'
                WHEN count(DISTINCT cust_id) < n_rows THEN 'repeated_key'
                WHEN bool_or(cust_id IN (SELECT cust_id FROM stored_customers)) THEN 'stored_key'
           END AS fault
    FROM {rules.with_violations(rules.conform_to_schema("customer_feed"), rules.ROW_RULES)}
    GROUP BY batch_id),
claims AS (SELECT batch_id, cust_id FROM customer_feed JOIN batches USING (batch_id) WHERE fault IS NULL),
contested AS MATERIALIZED (
    SELECT later.batch_id, list(DISTINCT earlier.batch_id) AS rivals,
           row_number() OVER (ORDER BY later.batch_id) AS turn
    FROM claims later JOIN claims earlier USING (cust_id)
    WHERE earlier.batch_id < later.batch_id
    GROUP BY later.batch_id),
replay(turn, beaten) AS (
    SELECT 0::BIGINT, []::BIGINT[]
    UNION ALL
    SELECT contested.turn, if(list_has_all(beaten, rivals), beaten, list_append(beaten, batch_id))
    FROM replay JOIN contested ON contested.turn = replay.turn + 1)
SELECT batch_id, n_rows, n_invalid,
       coalesce(fault, if(batch_id IN (SELECT unnest(beaten) FROM replay), 'loaded_key', 'accepted')) AS outcome
FROM batches
"""

ROW_DESTINATIONS = f"""
SELECT feed_id, cust_id, broken, if(broken = '', 'customer', 'quarantine') AS destination
FROM {rules.with_violations(rules.conform_to_schema(rules.MESSAGES), rules.ROW_RULES | rules.STORED_KEY_RULE)}
"""

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"]*)'
_RAW_FIELDS = {
    name: f"fields[{index}]"
    for index, name in enumerate(rules.CUSTOMER_COLUMNS, start=1)
}
_NUMERIC_FIELDS = {
    "cust_id": rules.parse_integer(_RAW_FIELDS["cust_id"], "BIGINT"),
    "country_id": rules.parse_integer(_RAW_FIELDS["country_id"], "BIGINT"),
    "cust_year_of_birth": rules.parse_integer(_RAW_FIELDS["cust_year_of_birth"]),
    "cust_credit_limit": rules.parse_money(_RAW_FIELDS["cust_credit_limit"]),
}
_CAST_FAILED = " OR ".join(
    f"{_RAW_FIELDS[name]} IS NOT NULL AND {value} IS NULL"
    for name, value in _NUMERIC_FIELDS.items()
)
_PARSED_COLUMNS = ", ".join(
    f"if(status = 'ok', {value}, NULL) AS {name}"
    for name, value in (_RAW_FIELDS | _NUMERIC_FIELDS).items()
)

PARSED_LINES = rf"""
WITH lines AS (
    SELECT file_name, unnest(regexp_split_to_array(line_text, '[\r\n]')) AS line FROM customer_lines),
split AS (
    SELECT *, [nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
               FOR field IN regexp_extract_all(line || ',', '{_FIELD_PATTERN},', 1)] AS fields
    FROM lines WHERE line <> '' AND NOT starts_with(line, 'CUST_ID')),
judged AS (
    SELECT *, CASE WHEN NOT regexp_full_match(line, '{_FIELD_PATTERN}(,{_FIELD_PATTERN}){{14}}') THEN 'malformed'
                   WHEN {_CAST_FAILED} THEN 'bad_number'
                   ELSE 'ok' END AS status
    FROM split)
SELECT file_name, status, {_PARSED_COLUMNS}, if(status = 'ok', NULL, line) AS raw_line FROM judged
"""
