"""Registry of named queries, used by the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans import (
    archives,
    companies,
    concepts,
    extraction,
    learning,
    loading,
    quality,
    register,
    search,
    streams,
)

QUERY_MODULES = (
    loading,
    archives,
    extraction,
    concepts,
    register,
    search,
    quality,
    companies,
    learning,
    streams,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
