"""Look up the predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from assayfold.plans import (
    curation,
    ensembles,
    evaluation,
    heads,
    runs,
    scoring,
    sequence_models,
    splits,
    uploads,
    validation,
)

_QUERY_MODULES = (
    curation,
    uploads,
    splits,
    heads,
    sequence_models,
    validation,
    evaluation,
    runs,
    scoring,
    ensembles,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query modules' public DataFrame-returning functions, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__.get("return") == "DataFrame"
    }
