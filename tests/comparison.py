"""Compare Spark results with DuckDB's."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tickerloom.schema import ALL_TABLES

_SPARK_TYPE_NAMES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    'STRUCT("label" VARCHAR, amount DECIMAL(20,2))[]': (
        "array<struct<label:string,amount:decimal(20,2)>>"
    ),
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in ALL_TABLES:
        path = Path(data_dir, f"{table.name}.parquet")
        connection.execute(f"CREATE VIEW {table.name} AS FROM read_parquet('{path}')")
    return connection


def query_duckdb(sql: str, data_dir: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that schema and rows match the query, ignoring row order and float rounding."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert actual_df.dtypes == list(zip(expected.columns, types))
        connection.register("actual", actual_df.toArrow())
        connection.execute(f"CREATE TEMP TABLE expected AS {sql}")
        # EXCEPT ALL removes exact matches, leaving few rows to compare individually.
        extra_rows = connection.sql("FROM actual EXCEPT ALL FROM expected").fetchall()
        missing_rows = connection.sql("FROM expected EXCEPT ALL FROM actual").fetchall()
    assert_same_rows(extra_rows, missing_rows)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    for got, wanted in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(expected)


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)], repr(row)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
