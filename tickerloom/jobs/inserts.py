"""Shared helpers for jobs that insert rows into a fact table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import year

from tickerloom.functions.dates import date_literal
from tickerloom.functions.sql import literal, aliased_columns
from tickerloom.plans import staged
from tickerloom.schema import FactTable, LoadedTable
from tickerloom.session import run_concurrently
from tickerloom.sources.store import Store, StoredTable

_MAX_ID_KEY = "highest id seen"


class IdAllocator:
    """Allocates surrogate IDs for rows to be inserted into a table.

    Commit ``progress`` with the rows: the next max ID lookup then starts from this high-water
    mark and can skip all older data using Parquet statistics.
    """

    def __init__(self, table: StoredTable):
        high_water_mark = table.progress.get(_MAX_ID_KEY, 0)
        max_id = (
            table.read()
            .filter(f"id > {high_water_mark}")
            .selectExpr("max(id)")
            .first()[0]
        )
        self.first: int = (max_id or high_water_mark) + 1
        self.progress = {_MAX_ID_KEY: self.first - 1}

    def expression(self, index_expr: str) -> str:
        """Return a SQL expression that maps the zero-based ``index_expr`` to an unused ID."""
        return f"{self.first}L + {index_expr}"


@dataclass(frozen=True)
class UncommittedRows:
    """Rows written for a table, in one partition folder per run, but not yet committed."""

    table: LoadedTable
    folder: str = ""
    counts: Mapping[date, int] = field(default_factory=dict)
    progress: Mapping[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> dict[str, str]:
        return {**self.table.columns, "loaded_run": "date"}

    def folder_of(self, run_date: date) -> str:
        return f"{self.folder}/run_date={run_date}"


def write_uncommitted_rows(
    store: Store, inserts_df: DataFrame, tables: Sequence[LoadedTable]
) -> dict[str, UncommittedRows]:
    """Write rows without exposing them to readers. ``offer_no`` must be consecutive per table."""
    agg_exprs = aliased_columns(added="count(*)", first_no="min(offer_no)")
    run_stats = inserts_df.groupBy("table_name", "run_date").agg(*agg_exprs).collect()

    def write_table(table: LoadedTable) -> UncommittedRows:
        table_runs = [run for run in run_stats if run.table_name == table.name]
        if not table_runs:
            return UncommittedRows(table)
        allocator = IdAllocator(store[table])
        table_df = inserts_df.filter(f"table_name = {literal(table.name)}").selectExpr(
            f"{allocator.expression(f'offer_no - {min(run.first_no for run in table_runs)}')} AS id",
            *staged.table_column_exprs(table),
            "run_date AS loaded_run",
            "run_date",
        )
        clustered_df = table_df.sortWithinPartitions(
            "run_date", *clustering_order(table)
        )
        folder = store[table].write(clustered_df, partition_by=["run_date"])
        return UncommittedRows(
            table,
            folder,
            {run.run_date: run.added for run in table_runs},
            allocator.progress,
        )

    return {
        rows.table.name: rows
        for rows in run_concurrently(store.spark, write_table, tables)
    }


def clustering_order(table: FactTable) -> list[str | Column]:
    """Return the sort order for Parquet data skipping by period type (reports) and year (loads)."""
    ticker, date_column, *period_type = table.key
    return [*period_type, year(date_column), ticker, date_column]


def filter_by_date_range(
    stored_df: DataFrame,
    table: FactTable,
    start_date: date | None,
    end_date: date | None,
) -> DataFrame:
    """Return the stored rows that could conflict with candidates in the inclusive date range.

    Most loads contain only recent dates, so this filter lets the scan skip older files.
    """
    if start_date is None or end_date is None:
        return stored_df.limit(0)
    return stored_df.filter(
        f"{table.date_column} BETWEEN {date_literal(start_date)} AND {date_literal(end_date)}"
    )
