"""Job run context: sources, target warehouse and as-of date."""

from __future__ import annotations

import os
from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from dimkeep.functions.dates import today
from dimkeep.operators.loading import alter
from dimkeep.operators.validation import Validator
from dimkeep.plans.dimensions import COUNTRY, CUSTOMER
from dimkeep.plans.spec import TableSpec
from dimkeep.sources.inputs import (
    CUSTOMER_FEED,
    LINEAGE_COLUMNS,
    STORED_COUNTRIES,
    STORED_CUSTOMERS,
    Sources,
)
from dimkeep.sources.scratch import new_scratch_path
from dimkeep.sources.warehouse import Table, Warehouse, generate_load_label

# A scheduler sets this environment variable to a date, so that reruns give the same validation results.
AS_OF_VARIABLE = "DIMKEEP_AS_OF"


class JobRun:
    """Context for a single job run. Without ``target_dir``, it writes to a new scratch directory.

    ``as_of`` defaults to the date in ``DIMKEEP_AS_OF``, or to today if that is unset.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        target_dir: str | None = None,
        as_of: date | None = None,
    ) -> None:
        self.spark = spark
        self.sources = Sources(spark, source_dir)
        self.target_dir = target_dir
        self.as_of = as_of or date.fromisoformat(
            os.environ.get(AS_OF_VARIABLE) or today().isoformat()
        )

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(
            self.spark, self.target_dir or new_scratch_path(self.spark, "target")
        )

    def read(self, source: TableSpec) -> DataFrame:
        return self.sources.read(source)

    def offered(self, source: TableSpec) -> DataFrame:
        """Read a source for loading without casting numbers, so that malformed values fail validation."""
        return self.sources.read(source, convert_numbers=False)

    def delivery_label(self, job: str, load_id: str | None, key_df: DataFrame) -> str:
        """Return the job's idempotency label for a delivery, from ``load_id`` or a digest of ``key_df``."""
        if load_id is None and self.target_dir is not None:
            digest = key_df.selectExpr(
                "count(*)", "sum(CAST(xxhash64(*) AS decimal(28,0)))"
            ).first()
            load_id = "-".join(map(str, digest))
        return f"{job}-{load_id or generate_load_label()}"

    def messages(self, columns: Sequence[str]) -> DataFrame:
        """Read ``feed_id`` and the given columns from the customer feed, dropping duplicate messages."""
        return self.read(CUSTOMER_FEED).selectExpr("feed_id", *columns).distinct()

    def validator(self, spec: TableSpec = CUSTOMER) -> Validator:
        """Build a validator for a customer table spec, with the stored countries as the parent table."""
        return Validator(spec, {COUNTRY.name: self.read(STORED_COUNTRIES)}, self.as_of)

    def countries(self) -> Table:
        """Return the target country table, initializing it from the stored countries if needed."""
        return self._stored_copy(COUNTRY, STORED_COUNTRIES)

    def customers(self, with_lineage: bool = False) -> Table:
        """Return the target customer table, initializing it from the stored customers if needed."""
        self.countries()
        table = self._stored_copy(CUSTOMER, STORED_CUSTOMERS)
        missing_columns = [
            name for name in LINEAGE_COLUMNS if name not in table.spec.types
        ]
        if with_lineage and missing_columns:
            alter(
                table,
                table.spec.add_columns(
                    **{name: CUSTOMER_FEED.types[name] for name in missing_columns}
                ),
            )
        return table

    def _stored_copy(self, spec: TableSpec, source: TableSpec) -> Table:
        table = self.warehouse.find(spec.name)
        return table or self.warehouse.create(
            spec, self.sources.path(source) or self.read(source)
        )
