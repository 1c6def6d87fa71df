"""DuckDB reference queries for the profiling jobs."""

from itertools import combinations, permutations

from dimkeep.jobs import rules_sql as rules

_GEOGRAPHY_COLUMNS = [
    "cust_postal_code",
    "cust_city",
    "cust_state_province",
    *rules.COUNTRY_SELECT_LIST.split(", "),
]
_IDENTIFYING_COLUMNS = sorted(
    "cust_id cust_first_name cust_last_name cust_main_phone_number cust_email cust_postal_code".split()
)
_NORMALIZED_COLUMNS = [
    *rules.CODED_COLUMNS,
    "cust_city",
    "cust_state_province",
    "country_name",
]
_WEEK_START = "date_trunc('week', timezone('UTC', changed_at))::DATE AS week_start,"


def _build_column_profile_query(name: str) -> str:
    if name in rules.WIDTHS:
        metrics = f"count(*) FILTER (rtrim({name}, ' ') = ''), max(length(rtrim({name}, ' '))), NULL, NULL"
    else:
        metrics = (
            f"NULL, NULL, min({name})::DECIMAL(21, 2), max({name})::DECIMAL(21, 2)"
        )
    return f"SELECT '{name}', count(*) - count({name}), count(DISTINCT {name}), {metrics} FROM customer_feed"


def _build_candidate_key_query(names: tuple[str, ...]) -> str:
    all_not_null = " AND ".join(f"{name} IS NOT NULL" for name in names)
    return f"""
        SELECT '{",".join(names)}' AS key_columns, count(*) FILTER (NOT ({all_not_null})) AS n_null_rows,
               count(DISTINCT ({", ".join(names)})) FILTER ({all_not_null}) AS n_distinct,
               count(*) - n_null_rows - n_distinct AS n_surplus, n_distinct = count(*) AS is_key
        FROM customers_core"""


NUMBERED_CHANNEL_CLASSES = """
SELECT channel_class, row_number() OVER (ORDER BY channel_class NULLS FIRST) AS position
FROM channel_source GROUP BY channel_class ORDER BY position
"""

CODED_VALUES = f"""
SELECT column_name, value,
       row_number() OVER (PARTITION BY column_name ORDER BY value NULLS FIRST) AS position,
       count(*) AS n_rows, count(*) / (SELECT count(*) FROM customers_ext) AS share,
       CASE column_name
            WHEN 'cust_gender' THEN rtrim(value, ' ') IN ('M', 'F', 'U')
            WHEN 'cust_marital_status' THEN value IN ('single', 'married', 'divorced', 'widow')
            ELSE regexp_full_match(value, '[A-H]') END IS NOT FALSE AS allowed
FROM {rules.unpivot("customers_ext", rules.CODED_COLUMNS)} GROUP BY column_name, value
"""

COLUMN_PROFILES = f"""
FROM ({rules.union_all(map(_build_column_profile_query, rules.CUSTOMER_COLUMNS))})
AS profiles(column_name, n_null, n_distinct, n_blank, longest, min_value, max_value)
SELECT column_name, n_null, n_distinct, n_blank, longest::INTEGER AS max_length, min_value, max_value
"""

NORMALIZATION_COLLISIONS = f"""
SELECT column_name, lower(rtrim(value, ' ')) AS folded, count(*) AS n_spellings,
       sum(n)::BIGINT AS n_rows, first(value ORDER BY n DESC, value) AS top_spelling
FROM (SELECT *, count(*) AS n FROM {rules.unpivot(rules.MESSAGES, _NORMALIZED_COLUMNS)} GROUP BY ALL)
WHERE value IS NOT NULL GROUP BY column_name, folded HAVING n_spellings > 1
"""

CONFLICTING_COUNTRIES = f"""
SELECT {rules.COUNTRY_SELECT_LIST}, count(*) AS n_rows, count(*) OVER (PARTITION BY country_id) AS n_variants,
       min(received_at) AS first_received_at
FROM {rules.MESSAGES} WHERE country_id IS NOT NULL GROUP BY {rules.COUNTRY_SELECT_LIST} QUALIFY n_variants > 1
"""

WEEKLY_DRIFT = f"""
WITH weekly AS MATERIALIZED (
    SELECT column_name, week_start, value, count(*) AS n,
           n / sum(n) OVER (PARTITION BY column_name, week_start) AS share
    FROM {rules.unpivot(rules.MESSAGES, rules.CODED_COLUMNS, _WEEK_START)}
    GROUP BY column_name, week_start, value),
known AS (
    SELECT column_name, value, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
    FROM {rules.unpivot("stored_customers", rules.CODED_COLUMNS)} GROUP BY column_name, value),
gaps AS (
    SELECT column_name, week_start, value, sum(n) AS n, abs(sum(share)) AS gap, min(share) > 0 AS is_new
    FROM (FROM weekly
          UNION ALL
          SELECT column_name, week_start, value, 0, -share
          FROM known JOIN (SELECT DISTINCT column_name, week_start FROM weekly) USING (column_name))
    GROUP BY column_name, week_start, value)
SELECT column_name, week_start, sum(n)::BIGINT AS n_rows, count(value) FILTER (is_new) AS n_new_values,
       if(EXISTS (FROM stored_customers), sum(gap) / 2, NULL) AS distance
FROM gaps GROUP BY column_name, week_start
"""

GEOGRAPHY_DEPENDENCIES = rules.union_all(
    f"""SELECT '{determinant}' AS determinant, '{dependent}' AS dependent, count(*) AS n_values,
               count(*) FILTER (n_seen > 1) AS n_conflicting,
               coalesce(sum(n_off), 0)::BIGINT AS n_exceptions, n_conflicting = 0 AS holds
        FROM (SELECT count(*) AS n_seen, sum(n) - max(n) AS n_off
              FROM (SELECT {determinant}, {dependent}, count(*) AS n FROM customers_core GROUP BY ALL)
              WHERE {determinant} IS NOT NULL GROUP BY {determinant})"""
    for determinant, dependent in permutations(_GEOGRAPHY_COLUMNS, 2)
)

CANDIDATE_KEYS = rules.union_all(
    map(
        _build_candidate_key_query,
        [
            *combinations(_IDENTIFYING_COLUMNS, 1),
            *combinations(_IDENTIFYING_COLUMNS, 2),
        ],
    )
)
