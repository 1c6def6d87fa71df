"""DuckDB reference queries for the derived tables, excluding the hashed city keys, which DuckDB cannot reproduce."""

INCOME_BANDS = """
WITH labels AS (
    SELECT cust_income_level AS label, count(*) AS n_rows
    FROM customers_ext WHERE label IS NOT NULL GROUP BY label),
parsed AS (
    SELECT *, regexp_matches(label, '[Uu][Nn][Dd][Ee][Rr]') AS says_under,
           [replace(run, ',', '')::BIGINT FOR run IN regexp_extract_all(label, '[0-9][0-9,]*')
            IF length(replace(run, ',', '')) <= 18] AS amounts
    FROM labels)
SELECT label AS cust_income_level, if(regexp_matches(label, '^[A-Z](:|$)'), label[1], NULL) AS band,
       CASE WHEN len(amounts) > 1 OR NOT says_under THEN amounts[1] END AS income_from,
       CASE WHEN len(amounts) > 1 THEN amounts[2] WHEN says_under THEN amounts[1] END AS income_to,
       n_rows
FROM parsed
"""

GEOGRAPHY_TOTALS = """
SELECT CASE grouping(country_region, country_subregion, country_id)
            WHEN 0 THEN 'country' WHEN 1 THEN 'subregion' WHEN 3 THEN 'region' ELSE 'total' END AS level,
       country_region, country_subregion, country_id, count(DISTINCT country_id) AS n_countries,
       count(*) - count(cust_id) AS n_unused, count(cust_id) AS n_customers,
       coalesce(sum(cust_credit_limit), 0)::DECIMAL(38, 2) AS total_credit
FROM stored_countries LEFT JOIN stored_customers USING (country_id)
GROUP BY ROLLUP (country_region, country_subregion, country_id)
"""
