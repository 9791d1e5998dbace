"""Lookup of the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tuneloom.queries import (
    chats,
    cleaning,
    datasets,
    files,
    models,
    preparation,
    profiling,
    streams,
    training_logs,
)

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            preparation,
            profiling,
            cleaning,
            files,
            chats,
            datasets,
            models,
            training_logs,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
