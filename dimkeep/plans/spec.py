"""Table definitions: typed columns with widths, and named constraints.

Spark enforces none of this on Parquet, so each definition is a separate object. It is immutable
and is saved with its table; methods that alter it return a modified copy.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import asdict, dataclass, replace
from datetime import date
from typing import Any

# Rules implied by the column definitions rather than by a named constraint.
NOT_NULL = "NOT_NULL"
LENGTH = "LENGTH"
TYPE = "TYPE"

AS_OF_PLACEHOLDER = "{as_of}"

# Referential actions, applied when a referenced parent row is deleted or its key is updated.
NO_ACTION = "no_action"
CASCADE = "cascade"


class UnknownRule(KeyError):
    """Raised when a table has no constraint with the given name."""


@dataclass(frozen=True)
class ColumnSpec:
    """A column definition. ``data_type`` is a Spark SQL type name; ``width`` caps string length in characters."""

    name: str
    data_type: str = "string"
    width: int | None = None
    required: bool = False

    def __post_init__(self) -> None:
        object.__setattr__(self, "data_type", self.data_type.lower().replace(" ", ""))
        if self.width is not None and (self.data_type != "string" or self.width < 1):
            raise ValueError(
                f"{self.name}: only a string has a width, and it is at least 1"
            )


@dataclass(frozen=True)
class PrimaryKey:
    """A uniqueness constraint on ``columns``. Nullability is governed by each column's ``required``."""

    name: str
    columns: tuple[str, ...]

    def __post_init__(self) -> None:
        object.__setattr__(self, "columns", tuple(self.columns))


@dataclass(frozen=True)
class ForeignKey:
    """Requires each non-null value of ``column`` to exist in ``parent_column``, the key of table ``parent``.

    ``NO_ACTION`` rejects a change to the parent that would orphan a row. ``CASCADE`` propagates
    the parent's delete or key update to the child rows.
    """

    name: str
    column: str
    parent: str
    parent_column: str
    on_delete: str = NO_ACTION
    on_update: str = NO_ACTION

    def __post_init__(self) -> None:
        if not {self.on_delete, self.on_update} <= {NO_ACTION, CASCADE}:
            raise ValueError(f"{self.name}: an action is {NO_ACTION} or {CASCADE}")


@dataclass(frozen=True)
class Check:
    """A Spark SQL predicate that must not be false; null passes.

    Violations are reported against ``column``. The predicate may also reference other columns, and
    the ``{as_of}`` placeholder is replaced with the run date.
    """

    name: str
    column: str
    predicate: str

    def holds(self, as_of: date) -> str:
        """Return the SQL predicate with the as-of date substituted."""
        return self.predicate.replace(AS_OF_PLACEHOLDER, f"DATE '{as_of:%Y-%m-%d}'")

    def fails(self, as_of: date) -> str:
        """Return a non-null SQL expression that is true where the predicate is false."""
        return f"coalesce(NOT ({self.holds(as_of)}), false)"


Constraint = PrimaryKey | ForeignKey | Check

_CONSTRAINT_KINDS = {kind.__name__: kind for kind in (PrimaryKey, ForeignKey, Check)}


@dataclass(frozen=True)
class TableSpec:
    """A table's name, columns and constraints."""

    name: str
    columns: tuple[ColumnSpec, ...]
    constraints: tuple[Constraint, ...] = ()

    def __post_init__(self) -> None:
        object.__setattr__(self, "columns", tuple(self.columns))
        object.__setattr__(self, "constraints", tuple(self.constraints))
        _validate_identifiers([self.name])
        _validate_identifiers(self.column_names)
        _validate_identifiers(
            [NOT_NULL, LENGTH, TYPE, *(rule.name for rule in self.constraints)]
        )
        if sum(isinstance(rule, PrimaryKey) for rule in self.constraints) > 1:
            raise ValueError(f"{self.name} has more than one primary key")
        for rule in self.constraints:
            for name in rule.columns if isinstance(rule, PrimaryKey) else [rule.column]:
                self.column(name)

    @classmethod
    def of_types(cls, name: str, /, **types: str) -> TableSpec:
        """Create a spec without constraints from column names and their types."""
        return cls(
            name,
            tuple(ColumnSpec(column, data_type) for column, data_type in types.items()),
        )

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def types(self) -> dict[str, str]:
        return {column.name: column.data_type for column in self.columns}

    @property
    def widths(self) -> dict[str, int]:
        return {
            column.name: column.width
            for column in self.columns
            if column.width is not None
        }

    @property
    def required_columns(self) -> list[str]:
        return [column.name for column in self.columns if column.required]

    @property
    def schema(self) -> str:
        """The columns as a DDL string that Spark's readers accept."""
        return ", ".join(f"{column.name} {column.data_type}" for column in self.columns)

    @property
    def primary_key(self) -> PrimaryKey | None:
        return next(
            (rule for rule in self.constraints if isinstance(rule, PrimaryKey)), None
        )

    @property
    def foreign_keys(self) -> list[ForeignKey]:
        return [rule for rule in self.constraints if isinstance(rule, ForeignKey)]

    @property
    def checks(self) -> list[Check]:
        return [rule for rule in self.constraints if isinstance(rule, Check)]

    def column(self, name: str) -> ColumnSpec:
        for column in self.columns:
            if column.name == name:
                return column
        raise KeyError(f"{self.name} has no column {name}")

    def constraint(self, name: str) -> Constraint:
        for rule in self.constraints:
            if rule.name == name:
                return rule
        raise UnknownRule(f"{self.name} has no constraint {name}")

    def alter_column(
        self, name: str, *, width: int | None = None, required: bool | None = None
    ) -> TableSpec:
        """Change a column's width, nullability, or both."""
        old = self.column(name)
        new = replace(
            old,
            width=old.width if width is None else width,
            required=old.required if required is None else required,
        )
        return replace(
            self, columns=[new if column is old else column for column in self.columns]
        )

    def add_columns(self, **types: str) -> TableSpec:
        """Append nullable columns, which read as null for existing rows."""
        new_columns = (ColumnSpec(name, data_type) for name, data_type in types.items())
        return replace(self, columns=(*self.columns, *new_columns))

    def add_constraint(self, constraint: Constraint) -> TableSpec:
        return replace(self, constraints=(*self.constraints, constraint))

    def drop_constraint(self, name: str) -> TableSpec:
        """Drop the named constraint. Raises :class:`UnknownRule` if it does not exist."""
        dropped = self.constraint(name)
        return replace(
            self, constraints=[rule for rule in self.constraints if rule is not dropped]
        )

    def dropped_from(self, previous: TableSpec) -> set[str] | None:
        """Return the names of constraints dropped since ``previous``, or None if anything else changed."""
        if self.columns != previous.columns or not set(self.constraints) <= set(
            previous.constraints
        ):
            return None
        return {rule.name for rule in set(previous.constraints) - set(self.constraints)}

    def only(self, *names: str) -> TableSpec:
        """Return a spec with only the given columns and no constraints, for column pruning on read."""
        return TableSpec(self.name, tuple(self.column(name) for name in names))

    def row_rules_on(self, *names: str) -> TableSpec:
        """Return a spec with only the given columns and the checks and foreign keys declared on them."""
        rules = [
            rule for rule in [*self.foreign_keys, *self.checks] if rule.column in names
        ]
        return replace(self.only(*names), constraints=rules)

    def renamed(self, name: str) -> TableSpec:
        return replace(self, name=name)

    def to_dict(self) -> dict[str, Any]:
        """Return the definition as a JSON-serializable dict."""
        rules = [
            {"kind": type(rule).__name__, **asdict(rule)} for rule in self.constraints
        ]
        columns = [asdict(column) for column in self.columns]
        return {"name": self.name, "columns": columns, "constraints": rules}

    @classmethod
    def from_dict(cls, data: dict[str, Any]) -> TableSpec:
        """Deserialize a spec from the output of :meth:`to_dict`."""
        rules = [dict(rule) for rule in data["constraints"]]
        return cls(
            data["name"],
            tuple(ColumnSpec(**column) for column in data["columns"]),
            tuple(_CONSTRAINT_KINDS[rule.pop("kind")](**rule) for rule in rules),
        )


def _validate_identifiers(names: list[str]) -> None:
    """Require unique ASCII identifiers: names appear unquoted in SQL and paths, and Spark ignores case."""
    for name, count in Counter(name.lower() for name in names).items():
        if not (name.isascii() and name.isidentifier()):
            raise ValueError(
                f"{name!r} is not a plain name of letters, digits and underscores"
            )
        if count > 1:
            raise ValueError(f"the name {name!r} is used twice")
