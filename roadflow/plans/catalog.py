"""Registry of the named queries exposed by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadflow.plans import (
    alerts,
    ingestion,
    loading,
    maintenance,
    models,
    quality,
    reports,
    spatial,
    streams,
    trends,
)

QUERY_MODULES = (
    ingestion,
    loading,
    reports,
    maintenance,
    quality,
    alerts,
    trends,
    spatial,
    streams,
    models,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
