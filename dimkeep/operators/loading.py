"""Inserts and schema changes that enforce table constraints. Each batch is validated, then written atomically."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from dimkeep.functions.dates import today
from dimkeep.operators.fitting import fit, normalize_column_case
from dimkeep.operators.validation import Validator, flag_stages
from dimkeep.operators.verdicts import (
    Audit,
    RulesBroken,
    get_flag_expressions,
    with_broken_insert_rules,
    tally,
)
from dimkeep.plans.spec import ColumnSpec, TableSpec, UnknownRule
from dimkeep.sources.scratch import materialize_at
from dimkeep.sources.warehouse import ConcurrentModificationError, Table, Warehouse

log = logging.getLogger(__name__)


def build_validator(table: Table, as_of: date | None = None) -> Validator:
    """Build a validator from the table's saved spec, reading parent tables from the same warehouse."""
    return Validator(
        table.spec, _read_parent_tables(table.warehouse, table.spec), as_of
    )


class StagedBatch:
    """A batch that has been staged and validated but not yet committed to its table.

    Columns are matched by name, and missing columns are null. The batch is conformed to the schema
    and materialized once in a staging directory with its validation flags. As a result, the rows
    validated are exactly the rows stored, the audit reads only flags and keys, and an accepted
    batch is moved into the table without being rewritten.
    """

    def __init__(self, table: Table, df: DataFrame, as_of: date | None = None) -> None:
        _require_known_columns(df, table.spec)
        self.table = table
        self._state = (table.spec, table.loads)
        self._stored = table.read() if table.loads else None
        self._folder = table.staging_path()
        self._flagged = materialize_at(
            fit(build_validator(table, as_of).flag(df), table.spec), self._folder
        )
        (self.audit,) = tally(
            self._flagged,
            table.spec,
            self._stored,
            [get_flag_expressions(self._flagged)],
        )

    def verdicts(self) -> DataFrame:
        """Return the conformed rows of a rejected batch, with each row's violated rules in ``broken``."""
        return with_broken_insert_rules(self._flagged, self.table.spec, self._stored)

    def settle(
        self,
        label: str | None = None,
        before_publish: Callable[[Audit], None] | None = None,
    ) -> Audit:
        """Append the batch if it is accepted; otherwise log the rule violations.

        ``before_publish`` is called after any writes finish and before they become visible. If it
        raises, readers of the table see no change.
        """
        if (self.table.spec, self.table.loads) != self._state:
            raise ConcurrentModificationError(
                f"{self.table.spec.name} has changed since the batch was validated"
            )
        if self.table.has_load(label):
            raise ValueError(
                f"{self.table.spec.name} already has a load labelled {label}"
            )
        staged = self.table.take_over(self._folder) if self.audit.accepted else None
        if before_publish is not None:
            before_publish(self.audit)
        if self.audit.accepted:
            self.table.publish(staged, label)
        else:
            log.warning("load refused. %s", self.audit)
        return self.audit


def try_insert(
    table: Table, df: DataFrame, as_of: date | None = None, label: str | None = None
) -> Audit:
    """Append all rows, or none if any row violates a rule, and return the audit."""
    return StagedBatch(table, df, as_of).settle(label)


def insert(table: Table, df: DataFrame, as_of: date | None = None) -> None:
    """Append all rows, or raise ``RulesBroken`` and append none."""
    try_insert(table, df, as_of).require_accepted()


def insert_with_relaxations(
    table: Table,
    df: DataFrame,
    relaxed_specs: Sequence[TableSpec],
    as_of: date | None = None,
) -> list[Audit]:
    """Apply progressively looser specs to the table, appending the rows under the first that accepts them.

    Returns one audit for the original spec and one per relaxed spec, all computed in a single pass
    over the rows. The relaxed specs must not change the primary key.
    """
    _require_known_columns(df, table.spec)
    specs, as_of = [table.spec, *relaxed_specs], as_of or today()
    if any(spec.primary_key != table.spec.primary_key for spec in specs):
        raise ValueError("the primary key cannot be relaxed in the course of a load")
    validators = [
        Validator(spec, _read_parent_tables(table.warehouse, spec), as_of)
        for spec in specs
    ]
    flagged_df, flags = flag_stages(validators, df)
    staging_dir = table.staging_path()
    flagged_df = materialize_at(fit(flagged_df, specs[-1]), staging_dir)
    audits = tally(flagged_df, table.spec, table.read() if table.loads else None, flags)

    first_passing_spec = next(
        (spec for spec, audit in zip(specs, audits) if audit.accepted), None
    )
    for spec in specs:
        alter(table, spec, as_of)
        if spec is first_passing_spec:
            widths_match = spec.widths == specs[-1].widths
            table.publish(
                table.take_over(staging_dir)
                if widths_match
                else table.stage(fit(flagged_df, spec))
            )
    return audits


def alter(table: Table, spec: TableSpec, as_of: date | None = None) -> None:
    """Apply a new spec to the table, or raise ``RulesBroken`` if existing rows violate it.

    Only new or tightened rules are validated, so widening a column or dropping a rule reads no data.
    """
    if spec == table.spec:
        return
    tightened_spec = _get_tightened_spec(table.spec, spec)
    if table.loads and (
        tightened_spec.constraints
        or tightened_spec.widths
        or tightened_spec.required_columns
    ):
        validator = Validator(
            tightened_spec, _read_parent_tables(table.warehouse, tightened_spec), as_of
        )
        validator.audit(fit(table.read(), spec)).require_accepted()
    table.save_spec(spec)


def try_alter_table(
    table: Table,
    update_spec: Callable[[TableSpec], TableSpec],
    as_of: date | None = None,
) -> tuple[str, int]:
    """Attempt a spec change. Return its status (applied, blocked or unknown_rule) and the violating row count."""
    try:
        alter(table, update_spec(table.spec), as_of)
    except UnknownRule:
        return "unknown_rule", 0
    except RulesBroken as exc:
        log.warning("change refused. %s", exc)
        return "blocked", exc.audit.n_bad
    return "applied", 0


def _require_known_columns(df: DataFrame, spec: TableSpec) -> None:
    unknown_cols = [
        name
        for name in normalize_column_case(df, spec).columns
        if name not in spec.types
    ]
    if unknown_cols:
        raise ValueError(f"{spec.name} has no column {', '.join(unknown_cols)}")


def _read_parent_tables(warehouse: Warehouse, spec: TableSpec) -> dict[str, DataFrame]:
    return {fk.parent: warehouse.table(fk.parent).read() for fk in spec.foreign_keys}


def _get_tightened_spec(old_spec: TableSpec, new_spec: TableSpec) -> TableSpec:
    """Return ``new_spec`` without the rules that ``old_spec`` already guarantees."""
    columns = []
    for column in new_spec.columns:
        column_exists = column.name in old_spec.types
        old_column = (
            old_spec.column(column.name)
            if column_exists
            else ColumnSpec(column.name, column.data_type)
        )
        if old_column.data_type != column.data_type:
            raise ValueError(
                f"the type of {column.name} cannot change without rewriting the table"
            )
        is_narrower = column.width is not None and (
            old_column.width is None or column.width < old_column.width
        )
        width = column.width if is_narrower else None
        columns.append(
            replace(
                column,
                width=width,
                required=column.required and not old_column.required,
            )
        )
    added_constraints = [
        rule for rule in new_spec.constraints if rule not in old_spec.constraints
    ]
    return TableSpec(new_spec.name, columns, added_constraints)
