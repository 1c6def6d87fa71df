"""Full loads of the country, customer and channel dimensions. Each load is atomic."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from dimkeep.jobs.candidates import (
    build_channel_candidates,
    count_candidates_by_flags,
    build_country_candidates,
    build_customer_candidates,
)
from dimkeep.jobs.run import JobRun
from dimkeep.operators.loading import StagedBatch, alter, insert_with_relaxations
from dimkeep.operators.profiling import count_column_violations, flag_misfits
from dimkeep.operators.verdicts import Audit
from dimkeep.plans.dimensions import CHANNEL_STAGES, COUNTRY, CUSTOMER, CUSTOMER_STAGES
from dimkeep.plans.spec import TableSpec
from dimkeep.sources.inputs import CHANNEL_SOURCE, CUSTOMERS_CORE, CUSTOMERS_EXT
from dimkeep.sources.scratch import new_scratch_path
from dimkeep.sources.small import create_small_dataframe
from dimkeep.sources.warehouse import Table, Warehouse, generate_load_label


@dataclass(frozen=True)
class Dimension:
    """A dimension's schema stages and the query that builds its candidate rows."""

    stages: Sequence[TableSpec]
    candidates: Callable[[JobRun], DataFrame]

    @property
    def name(self) -> str:
        return self.stages[0].name

    def table(self, run: JobRun) -> Table:
        """Create the table if it does not exist and apply any pending schema migrations."""
        table = run.warehouse.ensure(self.stages[0])
        for old_spec, new_spec in zip(self.stages, self.stages[1:]):
            if table.spec == old_spec:
                alter(table, new_spec, run.as_of)
        return table


COUNTRIES = Dimension(
    [COUNTRY], lambda run: build_country_candidates(run.offered(CUSTOMERS_CORE))
)
CUSTOMERS = Dimension(
    CUSTOMER_STAGES,
    lambda run: build_customer_candidates(
        run.offered(CUSTOMERS_CORE), run.offered(CUSTOMERS_EXT)
    ),
)
CHANNELS = Dimension(
    CHANNEL_STAGES, lambda run: build_channel_candidates(run.offered(CHANNEL_SOURCE))
)

# Load countries first because customers reference them by foreign key.
LOAD_ORDER = (COUNTRIES, CUSTOMERS, CHANNELS)


def create_dimensions(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Create the three empty tables with their initial constraints and profile the extracts against them.

    Returns one row per table column with its violation counts: ``n_missing`` for nulls in a required
    column and ``n_too_long`` for strings that exceed the column width.
    """
    run = JobRun(spark, source_dir, target_dir)
    column_profiles = []
    for dimension in LOAD_ORDER:
        spec = run.warehouse.create(dimension.stages[0]).spec
        if dimension is CUSTOMERS:
            flag_counts = count_candidates_by_flags(
                run.offered(CUSTOMERS_CORE),
                run.offered(CUSTOMERS_EXT),
                spec,
                flag_misfits,
            )
        else:
            flag_counts = flag_misfits(
                dimension.candidates(run), spec, "breaks"
            ).selectExpr("breaks", "1L AS n_rows")
        column_profiles.append(count_column_violations(flag_counts, spec))
    return reduce(DataFrame.union, column_profiles)


def load_country(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the country dimension from the countries in the customer extract.

    Returns every candidate row with the constraints it violates (``broken``) and whether the load was
    committed (``loaded``). Conflicting spellings are not reconciled and violate the primary key.
    """
    return _load(JobRun(spark, source_dir, target_dir), COUNTRIES)


def load_customer(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Join core customers with their demographics and load the customer dimension.

    The table is created with its initial constraints, which are relaxed before the load. Uses the
    target's countries, falling back to the stored countries if it has none. Returns every candidate
    row, conformed to the schema, with ``broken`` and ``loaded``.
    """
    run = JobRun(spark, source_dir, target_dir, as_of)
    run.countries()
    return _load(run, CUSTOMERS)


def load_channels(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the source channels into the channel dimension after dropping its class constraint.

    The distinct source classes are sorted and saved to the ``channel_classes`` table to document why
    the constraint was dropped. Returns every candidate row with ``broken`` and ``loaded``.
    """
    run = JobRun(spark, source_dir, target_dir)
    classes = run.read(CHANNEL_SOURCE).select("channel_class").distinct()
    run.warehouse.save("channel_classes", classes.orderBy("channel_class"))
    return _load(run, CHANNELS)


def load_dimensions(
    spark: SparkSession,
    source: str,
    target: str,
    as_of: date | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Create and load all three dimensions in one target, using the same as-of date.

    A rejected load does not stop or roll back the others, but customers are validated against the
    countries actually committed. Rerun with the same ``load_id`` to resume: tables already loaded
    under that id are skipped and reported with zero input rows.
    """
    run = JobRun(spark, source, target, as_of)
    report = []
    for name, audit in _load_in_order(run, load_id or generate_load_label()):
        n_input, n_invalid = (audit.n_rows, audit.n_bad) if audit else (0, 0)
        report.append(
            (
                name,
                n_input,
                n_invalid,
                n_invalid == 0,
                _count_published_rows(run.warehouse, name),
            )
        )
    schema = "table_name string, n_offered bigint, n_bad bigint, loaded boolean, n_stored bigint"
    return create_small_dataframe(spark, report, schema)


def load_all_dimensions(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Create and load all three dimensions, countries first, and report each outcome.

    Returns one row per table with the input and invalid row counts, the ``loaded`` flag and the final
    row count. Pass the same ``load_id`` to resume an interrupted or rejected load.
    """
    return load_dimensions(
        spark,
        source_dir,
        target_dir or new_scratch_path(spark, "target"),
        as_of,
        load_id,
    )


def resume_dimension_loads(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Simulate failure recovery: interrupt the three loads, rerun them twice and report each attempt.

    The first attempt fails after the customers are staged but before they are published. Attempts
    share state only through the target directory. Returns one row per attempt and table with the
    ``action`` taken and the row count visible to readers afterwards.
    """
    target_dir = target_dir or new_scratch_path(spark, "target")
    load_id = generate_load_label()
    report = []
    for attempt, before_publish in enumerate(
        [_fail_on_customer_load, None, None], start=1
    ):
        run = JobRun(spark, source_dir, target_dir, as_of)
        actions = {dimension.name: "unfinished" for dimension in LOAD_ORDER}
        with suppress(_SimulatedFailure):
            for name, audit in _load_in_order(run, load_id, before_publish):
                actions[name] = _get_load_action(audit)
        reader = Warehouse(spark, target_dir)
        report += [
            (attempt, name, actions[name], _count_published_rows(reader, name))
            for name in actions
        ]
    return create_small_dataframe(
        spark, report, "attempt int, table_name string, action string, n_stored bigint"
    )


def relax_and_retry_customer_load(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Report customer constraint violations per schema stage and load at the first stage that passes.

    The target must not have a customer table yet. All stages are validated in a single pass. Returns the
    violation count per ``stage`` and active constraint, with the stage's ``n_bad`` and ``accepted``.
    """
    run = JobRun(spark, source_dir, target_dir, as_of)
    run.countries()
    initial_spec, *relaxed_specs = CUSTOMER_STAGES
    audits = insert_with_relaxations(
        run.warehouse.create(initial_spec),
        CUSTOMERS.candidates(run),
        relaxed_specs,
        run.as_of,
    )
    report = [
        (stage, rule, n_rows, audit.n_bad, audit.accepted)
        for stage, audit in enumerate(audits)
        for rule, n_rows in sorted(audit.by_rule.items())
    ]
    schema = (
        "stage int, rule_name string, n_rows bigint, n_bad bigint, accepted boolean"
    )
    return create_small_dataframe(spark, report, schema)


def _load(run: JobRun, dimension: Dimension) -> DataFrame:
    """Attempt the load and read back the committed rows. Row-level violations are computed only on rejection."""
    table = dimension.table(run)
    load_label = generate_load_label()
    batch = StagedBatch(table, dimension.candidates(run), run.as_of)
    if batch.settle(load_label).accepted:
        loaded_rows = table.read_load(load_label).selectExpr(
            *dimension.stages[-1].column_names
        )
        return loaded_rows.selectExpr("*", "'' AS broken", "true AS loaded")
    return batch.verdicts().selectExpr("*", "false AS loaded")


def _load_in_order(
    run: JobRun, load_id: str, before_publish: Callable[[Audit], None] | None = None
) -> Iterator[tuple[str, Audit | None]]:
    """Load the dimensions in order, yielding each name and audit. The audit is None if already loaded."""
    for dimension in LOAD_ORDER:
        table, audit = dimension.table(run), None
        if not table.has_load(load_id):
            audit = StagedBatch(table, dimension.candidates(run), run.as_of).settle(
                load_id, before_publish
            )
        yield dimension.name, audit


def _count_published_rows(warehouse: Warehouse, name: str) -> int:
    table = warehouse.find(name)
    return table.read().count() if table and table.loads else 0


def _get_load_action(audit: Audit | None) -> str:
    if audit is None:
        return "skipped"
    return "loaded" if audit.accepted else "rejected"


class _SimulatedFailure(Exception):
    """Raised to interrupt a load during the failure recovery simulation."""


def _fail_on_customer_load(audit: Audit) -> None:
    if audit.table == CUSTOMER.name:
        raise _SimulatedFailure
