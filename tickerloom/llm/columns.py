"""Helpers for referencing input columns with arbitrary names and types."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame

from tickerloom.functions.sql import quoted


def text_or_empty(name: str) -> str:
    """Build SQL that reads a column as text, mapping null to '' and invalid UTF-8 to U+FFFD."""
    return f"make_valid_utf8(coalesce(string({quoted(name)}), ''))"


def non_conflicting_names(
    names: Iterable[str], result_columns: Collection[str]
) -> list[str]:
    """Return the names that do not collide with a result column, ignoring case as Spark does."""
    return [name for name in names if name.lower() not in result_columns]


def as_struct(names: Iterable[str]) -> str:
    """Wrap columns in a struct so their names cannot collide with an operator's own columns."""
    return f"struct({', '.join(map(quoted, names))})"


def row_hash(df: DataFrame, names: Collection[str]) -> str:
    """Build SQL that hashes the columns, skipping maps and variants, which Spark cannot hash."""
    hashable_columns = [
        name
        for name, dtype in df.dtypes
        if name in names and "map<" not in dtype and "variant" not in dtype
    ]
    return f"xxhash64({as_struct(hashable_columns)})"
