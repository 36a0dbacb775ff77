"""Track which runs and files have been loaded into each table.

Every load attempt lists its files in ``FILE_REPORT``. A table records the attempt in the same
commit as the run's rows, and only then do that attempt's files count as loaded.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from tickerloom.functions.dates import date_literal
from tickerloom.functions.sql import literals
from tickerloom.schema import FILE_REPORT, LoadedTable
from tickerloom.sources.store import Store

_LOADED, _WITHDRAWN = "load", "withdrawal"


def load_progress_entry(
    run_date: date, attempt: int, added_rows: int
) -> dict[str, int]:
    """Return the progress entry that marks an attempt's files for a run as loaded into a table."""
    return {f"{_LOADED} {run_date} {attempt}": added_rows}


def withdrawal_progress_entry(run_date: date) -> dict[str, int]:
    """Return the progress entry that marks a run as withdrawn from a table, blocking reloads."""
    return {f"{_WITHDRAWN} {run_date}": 1}


def get_committed_loads(
    store: Store, tables: Iterable[LoadedTable]
) -> list[tuple[date, str, int]]:
    """Return the run date, table name and attempt number of every committed load."""
    return [
        (date.fromisoformat(run_date), table.name, int(attempt))
        for table in tables
        for run_date, attempt in _parse_progress_entries(store, table, _LOADED)
    ]


def get_withdrawn_runs(store: Store, tables: Iterable[LoadedTable]) -> set[date]:
    """Return the dates of runs withdrawn (rolled back) from any of the tables."""
    return {
        date.fromisoformat(run_date)
        for table in tables
        for (run_date,) in _parse_progress_entries(store, table, _WITHDRAWN)
    }


def read_loaded_files(store: Store, tables: Iterable[LoadedTable]) -> DataFrame:
    """Return the ``table_name``, ``digest`` and ``loaded_run`` of each committed file."""
    is_committed = tuple_in(
        ["run_date", "table_name", "attempt"], get_committed_loads(store, tables)
    )
    report_df = store[FILE_REPORT].read().filter(is_committed)
    return report_df.selectExpr("table_name", "digest", "run_date AS loaded_run")


def in_runs(run_dates: Iterable[date]) -> str:
    """Return a SQL predicate matching rows whose ``run_date`` is in ``run_dates``."""
    in_list = ", ".join(map(date_literal, sorted(run_dates)))
    return f"run_date IN ({in_list})" if in_list else "false"


def tuple_in(columns: Iterable[str], value_tuples: Iterable[Iterable[object]]) -> str:
    """Return a multi-column SQL IN predicate for tuples of dates, table names or numbers."""
    in_list = literals(" ".join(map(str, values)) for values in value_tuples)
    return (
        f"concat_ws(' ', {', '.join(columns)}) IN ({in_list})" if in_list else "false"
    )


def _parse_progress_entries(
    store: Store, table: LoadedTable, entry_type: str
) -> list[list[str]]:
    return [
        tokens[1:]
        for tokens in map(str.split, store[table].progress)
        if tokens[0] == entry_type
    ]
