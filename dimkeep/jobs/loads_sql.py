"""DuckDB reference queries for the full load jobs."""

from dimkeep.jobs import rules_sql as rules

_CHANNEL_WIDTHS = {"channels_desc": 100, "channel_class": 20, "channel_total": 30}
_CHANNEL_RULES = {
    "NOT_NULL": "channel_id IS NULL OR channels_desc IS NULL OR channel_class IS NULL",
    "LENGTH": rules.any_exceeds_width(_CHANNEL_WIDTHS),
    "PK_CHANNELS": rules.repeated("channel_id"),
}
_FINAL_RULES = rules.ROW_RULES | rules.KEY_RULE


def _build_load_query(candidates: str, table_rules: dict[str, str]) -> str:
    validation_query = rules.with_violations(candidates, table_rules)
    return f"SELECT *, bool_and(broken = '') OVER () AS loaded FROM {validation_query}"


def _build_stage_violations_query(
    stage: int, widths: dict[str, int], dropped_rules: list[str]
) -> str:
    initial_rules = (
        rules.INITIAL_ROW_RULES
        | rules.KEY_RULE
        | {"LENGTH": rules.any_exceeds_width(widths)}
    )
    active_rules = {
        name: rule for name, rule in initial_rules.items() if name not in dropped_rules
    }
    candidates = rules.conform_to_schema(rules.CUSTOMER_CANDIDATES, widths)
    return f"""
        SELECT {stage} AS stage, rule_name, n_rows,
               (SELECT count(*) FROM {rules.with_violations(candidates, active_rules)} WHERE broken <> '') AS n_bad
        FROM ({rules.count_violations_per_rule(candidates, active_rules)})"""


def _build_column_metadata_query(
    table: str,
    candidates: str,
    columns: list[str],
    widths: dict[str, int],
    required: list[str],
) -> str:
    types = {
        "cust_year_of_birth": "int",
        "cust_credit_limit": "decimal(18,2)",
    } | dict.fromkeys(widths, "string")
    return rules.union_all(
        f"""SELECT '{table}' AS table_name, {position} AS position, '{name}' AS column_name,
                   '{types.get(name, "bigint")}' AS data_type, {widths.get(name, "NULL")}::INTEGER AS width,
                   {name in required} AS required,
                   count(*) FILTER ({name in required} AND {name} IS NULL) AS n_missing,
                   count(*) FILTER (length(rtrim({name}::VARCHAR, ' ')) > {widths.get(name, "NULL")}) AS n_too_long
            FROM {candidates}"""
        for position, name in enumerate(columns, start=1)
    )


_COUNTRY_COLUMNS = rules.COUNTRY_SELECT_LIST.split(", ")
_CHANNEL_COLUMNS = ["channel_id", *_CHANNEL_WIDTHS]
_CHANNELS = "(SELECT * RENAME (channel_desc AS channels_desc) FROM channel_source)"

CREATED_COLUMNS = rules.union_all(
    [
        _build_column_metadata_query(
            "country",
            rules.COUNTRY_CANDIDATES,
            _COUNTRY_COLUMNS,
            rules.COUNTRY_WIDTHS,
            _COUNTRY_COLUMNS,
        ),
        _build_column_metadata_query(
            "customer",
            rules.CUSTOMER_CANDIDATES,
            rules.CUSTOMER_COLUMNS,
            rules.INITIAL_WIDTHS,
            rules.REQUIRED_COLUMNS,
        ),
        _build_column_metadata_query(
            "channels",
            _CHANNELS,
            _CHANNEL_COLUMNS,
            _CHANNEL_WIDTHS,
            _CHANNEL_COLUMNS[:3],
        ),
    ]
)

LOADED_COUNTRIES = _build_load_query(
    rules.trim_to_widths(rules.COUNTRY_CANDIDATES, rules.COUNTRY_WIDTHS),
    rules.COUNTRY_RULES,
)
LOADED_CUSTOMERS = _build_load_query(
    rules.conform_to_schema(rules.CUSTOMER_CANDIDATES), _FINAL_RULES
)
LOADED_CHANNELS = _build_load_query(
    rules.trim_to_widths(_CHANNELS, _CHANNEL_WIDTHS), _CHANNEL_RULES
)

_RULES_WITH_LOADED_COUNTRY_FK = _FINAL_RULES | {
    "FK_CUSTOMER_COUNTRY": "country_id IS NOT NULL "
    "AND country_id NOT IN (SELECT country_id FROM countries WHERE loaded)"
}

LOAD_OUTCOMES = f"""
WITH countries AS ({LOADED_COUNTRIES}),
outcomes AS (
    SELECT 'country' AS table_name, count(*) AS n_offered, count(nullif(broken, '')) AS n_bad
    FROM countries
    UNION ALL
    SELECT 'customer', count(*), count(nullif(broken, ''))
    FROM ({_build_load_query(rules.conform_to_schema(rules.CUSTOMER_CANDIDATES), _RULES_WITH_LOADED_COUNTRY_FK)})
    UNION ALL
    SELECT 'channels', count(*), count(nullif(broken, '')) FROM ({LOADED_CHANNELS}))
SELECT *, n_bad = 0 AS loaded, if(n_bad = 0, n_offered, 0) AS n_stored FROM outcomes
"""

RESTART_STATES = f"""
WITH states AS (
    SELECT *, unnest([1, 2, 3]) AS attempt, if(table_name = 'country', 1, 2) AS finished_in
    FROM ({LOAD_OUTCOMES}))
SELECT attempt, table_name,
       CASE WHEN attempt < finished_in THEN 'unfinished'
            WHEN NOT loaded THEN 'rejected'
            WHEN attempt = finished_in THEN 'loaded'
            ELSE 'skipped' END AS action,
       if(attempt < finished_in, 0, n_stored) AS n_stored
FROM states
"""

VIOLATIONS_PER_STAGE = f"""
SELECT *, n_bad = 0 AS accepted FROM (
    {_build_stage_violations_query(0, rules.INITIAL_WIDTHS, [])}
    UNION ALL {_build_stage_violations_query(1, rules.WIDTHS, [])}
    UNION ALL {_build_stage_violations_query(2, rules.WIDTHS, ["CK_CUSTOMER_MARITAL"])}
    UNION ALL {_build_stage_violations_query(3, rules.WIDTHS, ["CK_CUSTOMER_MARITAL", "CK_CUSTOMER_INCOME"])})
"""
