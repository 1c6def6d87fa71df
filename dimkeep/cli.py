"""Command-line interface: ``python -m dimkeep JOB --source FOLDER [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import SparkSession

from dimkeep.jobs.catalog import all_jobs
from dimkeep.jobs.maintenance import Change, alter_table, run_sql
from dimkeep.plans.spec import Check, TableSpec

MAX_DISPLAY_ROWS = 50
EXIT_LOAD_REJECTED = 3

# Maps job parameters to CLI options. Each job exposes only the options in its signature.
_OPTIONS = {
    "source_dir": (
        "--source",
        {"required": True, "help": "folder of source tables, or catalog:DATABASE"},
    ),
    "target_dir": (
        "--target",
        {"help": "folder of target tables; without it nothing is kept"},
    ),
    "as_of": (
        "--as-of",
        {"type": date.fromisoformat, "help": "date to judge by (default: today)"},
    ),
    "load_id": ("--load-id", {"help": "name of this load; give it again to resume"}),
    "files_dir": ("--files", {"help": "folder of comma-separated customer files"}),
    "inbox_dir": ("--inbox", {"help": "folder in which the feeds arrive"}),
    "rule_name": ("--rule", {"required": True, "help": "name of the rule"}),
    "moment": (
        "--moment",
        {
            "type": datetime.fromisoformat,
            "help": "point in time, in UTC unless it has a zone",
        },
    ),
    "target": ("--target", {"required": True, "help": "folder of target tables"}),
    "table_name": ("--table", {"required": True, "help": "name of the table"}),
    "statement": (
        "--query",
        {"required": True, "help": "Spark SQL that reads the tables by their names"},
    ),
}


def _set_width(text: str) -> Change:
    column, _, width = text.partition("=")
    return partial(TableSpec.alter_column, name=column, width=int(width))


def _set_required(column: str, required: bool) -> Change:
    return partial(TableSpec.alter_column, name=column, required=required)


def _add_check(text: str) -> Change:
    return partial(TableSpec.add_constraint, constraint=Check(*text.split(":", 2)))


# Options that append to the list of schema changes, each mapped to its metavar and value parser.
_CHANGE_OPTIONS = {
    "--width": ("COLUMN=WIDTH", _set_width),
    "--require": ("COLUMN", partial(_set_required, required=True)),
    "--allow-null": ("COLUMN", partial(_set_required, required=False)),
    "--add-check": ("NAME:COLUMN:PREDICATE", _add_check),
    "--drop-rule": ("NAME", lambda name: partial(TableSpec.drop_constraint, name=name)),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "dimkeep", description="Rule-checked dimension tables on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (
        all_jobs() | {"alter_table": alter_table, "sql": run_sql}
    ).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        for parameter in list(inspect.signature(job).parameters)[1:]:
            if parameter == "changes":
                for flag, (metavar, parse) in _CHANGE_OPTIONS.items():
                    subparser.add_argument(
                        flag,
                        dest=parameter,
                        action="append",
                        default=[],
                        metavar=metavar,
                        type=parse,
                    )
            else:
                flag, option_kwargs = _OPTIONS[parameter]
                subparser.add_argument(flag, dest=parameter, **option_kwargs)
        subparser.add_argument(
            "--output", help="new folder to write the result to, instead of showing it"
        )
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job. Return ``EXIT_LOAD_REJECTED`` if it reports a rejected load or change, otherwise 0."""
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    output = arguments.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("dimkeep").setLevel(logging.INFO)

    result = job(
        SparkSession.builder.appName(f"dimkeep {job.__name__}").getOrCreate(),
        **arguments,
    )
    if output is None:
        result.show(MAX_DISPLAY_ROWS, truncate=40)
    else:
        result.write.parquet(output)
    status_columns = {"loaded", "applied"}.intersection(result.columns)
    return (
        EXIT_LOAD_REJECTED
        if any(not result.filter(f"NOT {name}").isEmpty() for name in status_columns)
        else 0
    )
