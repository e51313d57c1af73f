"""Built-in queries over a directory of the tables defined in ``tricorn.sources.tables``.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Any output it writes goes to the
session's scratch directory; call the underlying job or operator to choose the paths. Where the
result can be expressed in SQL, a ``<NAME>_SQL`` constant holds the equivalent DuckDB query.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tricorn.queries import (
    changing,
    counting,
    edges_and_wedges,
    estimating,
    scoring,
    streams,
    structure,
    text_files,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    counting,
    text_files,
    edges_and_wedges,
    structure,
    changing,
    streams,
    estimating,
    scoring,
)


def catalog() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
