"""Source table specs and a reader that loads them from a Parquet directory or a catalog database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimkeep.functions.numbers import is_safe_cast, is_number_type
from dimkeep.plans.dimensions import COUNTRY, CUSTOMER, DEMOGRAPHIC_COLUMNS
from dimkeep.plans.spec import TableSpec

CATALOG_PREFIX = "catalog:"

_CORE_TYPES = {
    name: data_type
    for name, data_type in CUSTOMER.types.items()
    if name == "cust_gender" or name not in DEMOGRAPHIC_COLUMNS
}

# Full extracts from the operational system. They have no key constraints.
CUSTOMERS_CORE = TableSpec.of_types("customers_core", **_CORE_TYPES | COUNTRY.types)
CUSTOMERS_EXT = TableSpec.of_types(
    "customers_ext",
    cust_id="bigint",
    cust_gender="string",
    cust_year_of_birth="int",
    cust_marital_status="string",
    cust_income_level="string",
    cust_credit_limit="decimal(19,4)",
)
CHANNEL_SOURCE = TableSpec.of_types(
    "channel_source",
    channel_id="bigint",
    channel_desc="string",
    channel_class="string",
    channel_total="string",
)

# Incremental feeds. Rows with the same feed_id or update_id are duplicates of one message.
CUSTOMER_FEED = TableSpec.of_types(
    "customer_feed",
    feed_id="bigint",
    batch_id="bigint",
    changed_at="timestamp",
    received_at="timestamp",
    **CUSTOMER.types | COUNTRY.types,
)
DEMOGRAPHICS_FEED = TableSpec.of_types(
    "demographics_feed",
    update_id="bigint",
    changed_at="timestamp",
    received_at="timestamp",
    cust_id="bigint",
    **dict.fromkeys(DEMOGRAPHIC_COLUMNS, "string"),
)
CUSTOMER_LINES = TableSpec.of_types(
    "customer_lines",
    line_id="bigint",
    file_name="string",
    line_no="int",
    line_text="string",
)

# Feed columns that trace a stored row back to its source message.
LINEAGE_COLUMNS = ("feed_id", "changed_at", "received_at")

# Dimension snapshots from a previous load.
STORED_COUNTRIES = TableSpec.of_types("stored_countries", **COUNTRY.types)
STORED_CUSTOMERS = TableSpec.of_types("stored_customers", **CUSTOMER.types)

# Change requests and manual reviews of suspected duplicates.
COUNTRY_DELETES = TableSpec.of_types(
    "country_deletes", request_id="bigint", country_id="bigint"
)
COUNTRY_REKEYS = TableSpec.of_types(
    "country_rekeys",
    request_id="bigint",
    old_country_id="bigint",
    new_country_id="bigint",
)
MATCH_REVIEWS = TableSpec.of_types(
    "match_reviews",
    pair_id="bigint",
    left_cust_id="bigint",
    right_cust_id="bigint",
    same_person="int",
)

ALL_SOURCES = (
    CUSTOMERS_CORE,
    CUSTOMERS_EXT,
    CHANNEL_SOURCE,
    CUSTOMER_FEED,
    DEMOGRAPHICS_FEED,
    CUSTOMER_LINES,
    STORED_COUNTRIES,
    STORED_CUSTOMERS,
    COUNTRY_DELETES,
    COUNTRY_REKEYS,
    MATCH_REVIEWS,
)


class Sources:
    """Reads source tables from a given location.

    ``location`` is either a directory with one ``<name>.parquet`` file or directory per table, or
    ``catalog:<database>`` for tables registered in the session's catalog.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def path(self, source: TableSpec) -> str | None:
        """Return the table's Parquet path, or None for a catalog table."""
        if self.location.startswith(CATALOG_PREFIX):
            return None
        return f"{self.location}/{source.name}.parquet"

    def read(self, source: TableSpec, convert_numbers: bool = True) -> DataFrame:
        """Read the full table and cast it to its declared schema. A missing column raises an error.

        If ``convert_numbers`` is False, a numeric column keeps its source type when the cast is unsafe.
        The file listing is cached so that every read in a run sees the same rows.
        """
        if source.name not in self._opened:
            path = self.path(source)
            database = self.location.removeprefix(CATALOG_PREFIX)
            df = (
                self.spark.read.parquet(path)
                if path
                else self.spark.table(f"{database}.{source.name}")
            )
            self._opened[source.name] = df
        df = self._opened[source.name]
        source_types = {name.lower(): data_type for name, data_type in df.dtypes}

        def build_cast_expr(name: str, target_type: str) -> str:
            source_type = source_types.get(name, target_type)
            is_unsafe = is_number_type(target_type) and not is_safe_cast(
                source_type, target_type
            )
            skip_cast = source_type == target_type or is_unsafe and not convert_numbers
            return name if skip_cast else f"CAST({name} AS {target_type}) AS {name}"

        return df.selectExpr(
            *(
                build_cast_expr(name, data_type)
                for name, data_type in source.types.items()
            )
        )
