"""Look up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from matchframe.queries import (
    analysis,
    archive,
    betting,
    features,
    form,
    ingest,
    models,
    steps,
    streams,
    teams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingest,
    archive,
    teams,
    form,
    features,
    analysis,
    models,
    betting,
    streams,
    steps,
)


def all_queries() -> dict[str, Query]:
    """Return the public ``(spark, data_dir)`` functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
