"""Small helpers for writing Spark SQL expressions from Python values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def aliased_columns(**expressions: str) -> list[Column]:
    """Build columns for ``groupBy`` and ``agg``, using each keyword as the alias."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def let(result: str, **bindings: str) -> str:
    """Bind named values in ``result``. Each is evaluated once and may reference earlier bindings.

    Spark may inline a plain column used inside a lambda and re-evaluate it for every element.
    """
    for name, value in reversed(bindings.items()):
        result = f"transform(array({value}), {name} -> {result})[0]"
    return result


def literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    # Escape ${name} too, or Spark would substitute a config value or an environment variable.
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def literals(values: Iterable[str]) -> str:
    """Build comma-separated string literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(literal, values))


def case_when(selector: str, branches: Mapping[str, str]) -> str:
    """Build a CASE expression returning the branch whose key equals ``selector``, or null."""
    cases = " ".join(
        f"WHEN {literal(key)} THEN {value}" for key, value in branches.items()
    )
    return f"CASE {selector} {cases} END"


def names_where(conditions: Mapping[str, str]) -> str:
    """Return an array of the names whose condition is true. A null condition counts as false."""
    matches = ", ".join(
        f"IF({condition}, {literal(name)}, '')"
        for name, condition in conditions.items()
    )
    return f"array_remove(array({matches}), '')"


def all_not_null(columns: Iterable[str]) -> str:
    """Check that all the given columns are non-null."""
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in columns) + ")"
