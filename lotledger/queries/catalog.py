"""Registry of predefined queries, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lotledger.queries import (
    analyses,
    charts,
    exports,
    marts,
    pages,
    predictions,
    raw,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            exports,
            raw,
            marts,
            pages,
            charts,
            analyses,
            predictions,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
