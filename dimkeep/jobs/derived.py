"""Dimensions and aggregates derived from customer data."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from dimkeep.functions.customers import extract_income_amounts, extract_income_band
from dimkeep.functions.text import ascii_lower_case
from dimkeep.jobs.run import JobRun
from dimkeep.operators.grouping import aggregate
from dimkeep.operators.validation import Validator
from dimkeep.plans.spec import ForeignKey, PrimaryKey, TableSpec
from dimkeep.sources.inputs import (
    CUSTOMERS_CORE,
    CUSTOMERS_EXT,
    STORED_COUNTRIES,
    STORED_CUSTOMERS,
)
from dimkeep.sources.scratch import materialize

_CITY_TEXT_COLUMNS = ("cust_state_province", "cust_city")
CITY_COLUMNS = ("country_id", *_CITY_TEXT_COLUMNS)

CITY = (
    TableSpec.of_types("city", city_key="bigint")
    .add_columns(
        **{name: CUSTOMERS_CORE.types[name] for name in CITY_COLUMNS},
        n_customers="bigint",
    )
    .alter_column("city_key", required=True)
    .add_constraint(PrimaryKey("PK_CITY", ("city_key",)))
)
CUSTOMERS_BY_CITY = (
    TableSpec(
        "customers_by_city",
        [c for c in CUSTOMERS_CORE.columns if c.name not in _CITY_TEXT_COLUMNS],
    )
    .add_columns(city_key="bigint")
    .alter_column("city_key", required=True)
    .add_constraint(ForeignKey("FK_CUSTOMER_CITY", "city_key", CITY.name, "city_key"))
)


def extract_income_bands(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Parse the extension extract's income labels into the ``income_bands`` lookup table.

    Each label yields a band letter and up to two amounts. A single amount is the lower bound, or the
    upper bound if the label contains "under".
    """
    run = JobRun(spark, source_dir, target_dir)
    label_col = "cust_income_level"
    label_counts = aggregate(
        run.read(CUSTOMERS_EXT).filter(f"{label_col} IS NOT NULL"),
        [label_col],
        n_rows="count(*)",
    )
    is_upper_bound = (
        f"size(amounts) = 1 AND contains({ascii_lower_case(label_col)}, 'under')"
    )
    bands = label_counts.selectExpr(
        "*", f"{extract_income_amounts(label_col)} AS amounts"
    ).selectExpr(
        label_col,
        f"{extract_income_band(label_col)} AS band",
        f"IF({is_upper_bound}, NULL, get(amounts, 0)) AS income_from",
        f"get(amounts, IF({is_upper_bound}, 0, 1)) AS income_to",
        "n_rows",
    )
    return run.warehouse.save("income_bands", bands)


def extract_city_dimension(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build a city dimension from the customer extract and write the customers with its surrogate key.

    The key is a hash of country, state and city, so it is deterministic and can be added to customers
    without a shuffle. On a hash collision, the next seed is tried. Writes ``customers_by_city`` and
    returns the ``city`` table.
    """
    run = JobRun(spark, source_dir, target_dir)
    core = run.read(CUSTOMERS_CORE)
    city_counts = materialize(
        aggregate(core, CITY_COLUMNS, n_customers="count(*)"), "cities"
    )
    seed = next(
        seed
        for seed in count()
        if Validator(CITY).audit(_keyed(city_counts, seed)).accepted
    )
    cities = _keyed(city_counts, seed)
    customers = _keyed(core, seed)
    referenced_keys = customers.select("city_key").distinct()
    Validator(CUSTOMERS_BY_CITY, {CITY.name: cities}).audit(
        referenced_keys
    ).require_accepted()

    city_table = run.warehouse.ensure(CITY)
    city_table.replace(cities)
    run.warehouse.ensure(CUSTOMERS_BY_CITY).replace(customers)
    return city_table.read()


def geography_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up stored customer counts and credit limits by country, subregion and region, with a grand total."""
    run = JobRun(spark, source_dir)
    country_totals = aggregate(
        run.read(STORED_CUSTOMERS),
        ["country_id"],
        n="count(*)",
        credit="sum(cust_credit_limit)",
    )
    countries = run.read(STORED_COUNTRIES).join(country_totals, "country_id", "left")
    hierarchy = ["country_region", "country_subregion", "country_id"]
    measures = [
        "count(*) AS n_countries",
        "count_if(n IS NULL) AS n_unused",
        "coalesce(sum(n), 0) AS n_customers",
        "CAST(coalesce(sum(credit), 0) AS decimal(38,2)) AS total_credit",
    ]
    level_expr = "CASE grouping_id() WHEN 0 THEN 'country' WHEN 1 THEN 'subregion' ELSE 'region' END AS level"
    subtotals = countries.groupingSets(
        [hierarchy, hierarchy[:2], hierarchy[:1]], *hierarchy
    ).agg(*map(expr, [level_expr, *measures]))
    # Unlike rollup(), a global aggregate returns a grand total row even when there are no countries.
    grand_total = countries.selectExpr("'total' AS level", *measures)
    return subtotals.unionByName(grand_total, allowMissingColumns=True).selectExpr(
        "level", "* EXCEPT (level)"
    )


def _keyed(rows: DataFrame, seed: int) -> DataFrame:
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in CITY_COLUMNS)
    return rows.selectExpr(
        "*", f"shiftrightunsigned(xxhash64({seed}, {hash_inputs}), 1) AS city_key"
    )
