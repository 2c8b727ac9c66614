"""Entry points for running each job and analysis on a folder of input tables.

A query takes ``(spark, folder)`` and returns a DataFrame. Any output is written to a new folder under
``spark.checkpoint.dir``; to choose the paths, call the underlying function in ``plans`` or ``streaming``.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tierwatch.queries import (
    feed,
    files,
    history,
    market,
    models,
    profiles,
    quality,
    reports,
    streams,
    weekly,
)

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: function
        for module in (
            feed,
            files,
            history,
            reports,
            weekly,
            market,
            profiles,
            quality,
            streams,
            models,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
