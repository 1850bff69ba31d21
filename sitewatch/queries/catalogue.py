"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sitewatch.queries import (
    clients,
    linkage,
    loading,
    monitoring,
    publishing,
    quality,
    streams,
    versions,
)

_QUERY_MODULES = (
    loading,
    versions,
    linkage,
    publishing,
    quality,
    monitoring,
    clients,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }
