"""Registry of the predefined jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from pressbox.plans import (
    catalogs,
    checks,
    forecasts,
    loads,
    lookups,
    statistics,
    storage,
    streams,
)

_JOB_MODULES = (
    lookups,
    statistics,
    checks,
    forecasts,
    catalogs,
    loads,
    storage,
    streams,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
