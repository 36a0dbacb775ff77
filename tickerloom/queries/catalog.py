"""Look up queries by name."""

from __future__ import annotations

import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickerloom.queries import (
    collecting,
    fundamentals,
    loading,
    market,
    models,
    quality,
    reports,
    revisions,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    collecting,
    loading,
    reports,
    fundamentals,
    market,
    quality,
    revisions,
    streams,
    models,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def duckdb_statement(name: str) -> str | None:
    """Return a query's DuckDB reference SQL, or None if it has no SQL equivalent."""
    return getattr(sys.modules[QUERIES[name].__module__], f"{name.upper()}_SQL", None)
