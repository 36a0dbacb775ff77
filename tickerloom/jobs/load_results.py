"""DataFrame summaries of load outcomes and loaded table contents."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickerloom.functions.numbers import as_wide_decimal
from tickerloom.functions.sql import literal, aliased_columns
from tickerloom.jobs.load import LoadAttempt
from tickerloom.operators.keyed import union_all
from tickerloom.schema import LOADED_TABLES, MONEY, PRICES, LoadedTable
from tickerloom.sources.store import Store

_OUTCOME_SCHEMA = pa.schema(
    {
        "run_date": pa.date32(),
        "table_name": pa.string(),
        "status": pa.string(),
        "file_count": pa.int64(),
        "offered_rows": pa.int64(),
        "invalid_rows": pa.int64(),
        "added_rows": pa.int64(),
    }
)


def build_outcome_table(spark: SparkSession, loads: Sequence[LoadAttempt]) -> DataFrame:
    """Return the status, file count and row counts of each load."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(map(vars, loads)), _OUTCOME_SCHEMA)
    )


def read_loaded_rows(store: Store, table: LoadedTable) -> DataFrame:
    """Read a table's keys, values and ``loaded_run`` (null unless a load inserted the row)."""
    df = store[table].read(loaded_run="date")
    return df.selectExpr(*table.key, *table.value_columns, "loaded_run")


def added_rows(store: Store) -> DataFrame:
    """Return all rows inserted by loads, with each table's primary measure as ``amount``."""
    return union_all(
        read_loaded_rows(store, table)
        .filter("loaded_run IS NOT NULL")
        .selectExpr(
            f"{literal(table.name)} AS table_name",
            "loaded_run AS run_date",
            "ticker",
            f"{table.date_column} AS row_date",
            "string(NULL) AS period_type" if table is PRICES else "period_type",
            f"CAST({table.headline} AS {MONEY}) AS amount",
        )
        for table in LOADED_TABLES
    )


def summarize_loaded_tables(store: Store) -> DataFrame:
    """Return total and inserted row counts and control totals per loaded table and ticker."""
    return union_all(
        read_loaded_rows(store, table)
        .groupBy(*aliased_columns(table_name=literal(table.name)), "ticker")
        .agg(
            *aliased_columns(
                total_rows="count(*)",
                added_rows="count(loaded_run)",
                last_date=f"max({table.date_column})",
                measure_sum=as_wide_decimal(f"sum({table.headline})"),
            )
        )
        for table in LOADED_TABLES
    )
