"""DuckDB reference queries for the schema change jobs."""

from dimkeep.jobs import rules_sql as rules

_INITIAL_CONFORMED_MESSAGES = rules.conform_to_schema(
    rules.MESSAGES, rules.INITIAL_WIDTHS
)
_NAMED_RULES = [
    name for name in rules.INITIAL_ROW_RULES if name not in ("NOT_NULL", "LENGTH")
]
_VALUE_LIST_COLUMNS = ("cust_marital_status", "cust_income_level")

COLUMN_CHANGE_DRY_RUNS = f"""
WITH trials AS (
    SELECT *, unnest([true, false]) AS nullable
    FROM (SELECT *, unnest([20, 25, 30, 50, 100, 200]) AS width
          FROM (SELECT unnest({list(rules.WIDTHS)}) AS column_name)))
SELECT column_name, width, nullable,
       count(cust_id) FILTER (length(rtrim(value, ' ')) > width OR value IS NULL AND NOT nullable) AS n_blocking,
       n_blocking = 0 AS accepted
FROM trials LEFT JOIN {rules.unpivot("stored_customers", rules.WIDTHS, "cust_id,")} USING (column_name)
GROUP BY column_name, width, nullable
"""

VIOLATIONS_WITHOUT_MARITAL_RULE = rules.count_violations_per_rule(
    rules.conform_to_schema(rules.CUSTOMER_CANDIDATES, rules.INITIAL_WIDTHS),
    {
        name: rule
        for name, rule in rules.INITIAL_ROW_RULES.items()
        if name != "CK_CUSTOMER_MARITAL"
    }
    | rules.KEY_RULE,
)

_IMPACTS = rules.union_all(
    f"""SELECT '{name}' AS rule_name, count(*) FILTER (contains(broken, '{name}')) AS n_breaking,
               count(*) FILTER (broken = '{name}') AS n_freed,
               count(*) FILTER (broken NOT IN ('', '{name}')) AS n_still_bad
        FROM judged"""
    for name in _NAMED_RULES
)

DROPPED_RULE_IMPACT = f"""
WITH judged AS MATERIALIZED {rules.with_violations(_INITIAL_CONFORMED_MESSAGES, rules.INITIAL_ROW_RULES)}
{_IMPACTS}
"""

_BLOCKING_RULES = {
    name: rule for name, rule in rules.INITIAL_ROW_RULES.items() if name != "LENGTH"
} | {name: f"length({name}) > {width}" for name, width in rules.INITIAL_WIDTHS.items()}
_RELAXATIONS = sorted(set(_BLOCKING_RULES) - {"NOT_NULL", "FK_CUSTOMER_COUNTRY"})

RELAXATION_ORDER = f"""
WITH RECURSIVE kinds AS MATERIALIZED (
    SELECT string_split(broken, ',') AS obstacles, count(*) AS n
    FROM {rules.with_violations(_INITIAL_CONFORMED_MESSAGES, _BLOCKING_RULES)} GROUP BY broken),
plan(step, removed, n_admitted) AS (
    SELECT 0, [''], (SELECT coalesce(sum(n), 0)::BIGINT FROM kinds WHERE obstacles = [''])
    UNION ALL (
        SELECT step + 1, tried,
               (SELECT coalesce(sum(n), 0)::BIGINT FROM kinds WHERE list_has_all(tried, obstacles)) AS total
        FROM (SELECT step, unnest([list_append(removed, name) FOR name IN {_RELAXATIONS}
                                   IF NOT list_contains(removed, name)]) AS tried
              FROM plan)
        ORDER BY total DESC, tried LIMIT 1))
SELECT step, removed[-1] AS relaxation, n_admitted - lag(n_admitted) OVER (ORDER BY step) AS n_gained,
       n_admitted
FROM plan QUALIFY step > 0
"""

STORED_AND_INCOMING_VALUES = f"""
SELECT column_name, value, count(*) FILTER (is_stored) AS n_stored,
       count(*) FILTER (NOT is_stored) AS n_feed, n_stored > 0 AS allowed
FROM ({rules.unpivot("stored_customers", _VALUE_LIST_COLUMNS, "true AS is_stored,")}
      UNION ALL {rules.unpivot(rules.conform_to_schema(rules.MESSAGES), _VALUE_LIST_COLUMNS, "false,")})
WHERE value IS NOT NULL GROUP BY column_name, value
"""
