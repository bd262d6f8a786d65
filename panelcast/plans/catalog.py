"""Registry of built-in queries for the command line."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from panelcast.plans import (
    analytics,
    dashboard,
    forecasting,
    ingest,
    revisions,
    scoring,
    series,
    stored_forests,
    streams,
)

_QUERY_MODULES = (
    ingest,
    analytics,
    series,
    forecasting,
    scoring,
    stored_forests,
    dashboard,
    revisions,
    streams,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
