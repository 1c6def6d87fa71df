"""Expressions for combining predicates and building structs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from dimkeep.functions.text import literal


def any_of(conditions: Iterable[str]) -> str:
    """Combine the conditions with three-valued OR. Empty input evaluates to false."""
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def any_null(columns: Iterable[str]) -> str:
    """Check whether any of the columns is null."""
    return any_of(f"{column} IS NULL" for column in columns)


def struct(columns: Iterable[str]) -> str:
    """Combine the columns into a struct, which compares and sorts field by field."""
    return f"struct({', '.join(columns)})"


def named_struct(fields: Mapping[str, object]) -> str:
    """Build a struct from a mapping of field names to expressions."""
    pairs = (f"{literal(name)}, {value}" for name, value in fields.items())
    return f"named_struct({', '.join(pairs)})"


def explode_records(records: Iterable[Mapping[str, object]]) -> str:
    """Build a SQL generator that explodes each input row into one row per record of expressions."""
    return f"inline(array({', '.join(map(named_struct, records))}))"
