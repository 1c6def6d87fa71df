"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from dimkeep.jobs import (
    appends,
    checks,
    country_changes,
    derived,
    estimates,
    identity,
    inspection,
    loads,
    maintenance,
    merges,
    models,
    profiles,
    quality,
    reconciliation,
    schema_changes,
    streams,
)

Job = Callable[..., DataFrame]

_MODULES = (
    loads,
    appends,
    merges,
    country_changes,
    schema_changes,
    maintenance,
    checks,
    quality,
    profiles,
    estimates,
    reconciliation,
    derived,
    identity,
    models,
    streams,
    inspection,
)


def all_jobs() -> dict[str, Job]:
    """Return the functions in the job modules whose first two parameters are ``spark`` and ``source_dir``."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source_dir"]
    }
