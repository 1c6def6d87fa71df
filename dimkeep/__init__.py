"""Dimension tables with enforced constraints on Apache Spark.

Define a table with :class:`TableSpec`, store it in a :class:`Warehouse`, validate rows against it with
a :class:`Validator` and load them with :func:`insert`. Built-in jobs for the country, customer
and channel dimensions are in :mod:`dimkeep.jobs`.
"""

from dimkeep.operators.loading import alter, insert, try_insert
from dimkeep.operators.referential import change_keys, delete
from dimkeep.operators.validation import Validator
from dimkeep.operators.verdicts import Audit, RulesBroken
from dimkeep.plans.spec import (
    CASCADE,
    NO_ACTION,
    Check,
    ColumnSpec,
    ForeignKey,
    PrimaryKey,
    TableSpec,
)
from dimkeep.sources.warehouse import Table, Warehouse

__all__ = [
    "CASCADE",
    "NO_ACTION",
    "Audit",
    "Check",
    "ColumnSpec",
    "ForeignKey",
    "PrimaryKey",
    "RulesBroken",
    "Table",
    "TableSpec",
    "Validator",
    "Warehouse",
    "alter",
    "change_keys",
    "delete",
    "insert",
    "try_insert",
]
