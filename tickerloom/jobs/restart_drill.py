"""Crash recovery drill: interrupt a load between commits, restart it and count visible rows."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame

from tickerloom.functions.sql import literal, aliased_columns, all_not_null
from tickerloom.jobs.load import LoadAttempt, load_runs
from tickerloom.operators.keyed import union_all
from tickerloom.schema import BALANCE, LOADED_TABLES, LoadedTable
from tickerloom.sources.store import Store

_ROW_COUNT_COLUMNS = (
    "rows_before",
    "rows_at_stop",
    "rows_after_first_run",
    "rows_final",
)


class _SimulatedCrash(Exception):
    """Raised to simulate a crash during the first attempt."""


def simulate_load_restart(
    store: Store, files_df: DataFrame, stop_before: LoadedTable = BALANCE
) -> DataFrame:
    """Load all runs, simulating one crash in the earliest just before ``stop_before`` commits.

    The second attempt reopens the store, so it sees only persisted state. Returns each table's
    row count at four snapshots and its final count of null-key rows, since only those rows would
    reveal a load that was applied twice.
    """
    snapshots: dict[str, list[DataFrame]] = {}
    first_run = None

    def take_snapshot(label: str) -> None:
        # A DataFrame is pinned to the files that were committed when it was created.
        if label not in snapshots:
            snapshots[label] = [store[table].read() for table in LOADED_TABLES]

    def inject_crash(load: LoadAttempt) -> None:
        nonlocal first_run
        if load.table_name == stop_before.name:
            first_run = load.run_date
            raise _SimulatedCrash

    def snapshot_after_first_run(load: LoadAttempt) -> None:
        if load.run_date != first_run:
            take_snapshot("rows_after_first_run")

    take_snapshot("rows_before")
    with suppress(_SimulatedCrash):
        load_runs(store, files_df, before_each=inject_crash)
    take_snapshot("rows_at_stop")
    load_runs(
        Store(store.spark, store.root), files_df, before_each=snapshot_after_first_run
    )
    take_snapshot("rows_after_first_run")
    take_snapshot("rows_final")

    def count_snapshot_rows(index: int, table: LoadedTable) -> DataFrame:
        snapshots_df = union_all(
            snapshots[label][index].selectExpr(
                f"{literal(label)} AS moment",
                f"{label == 'rows_final'} AND NOT {all_not_null(table.key)} AS has_null_key",
            )
            for label in _ROW_COUNT_COLUMNS
        )
        return snapshots_df.agg(
            *aliased_columns(
                table_name=literal(table.name),
                **{
                    label: f"count_if(moment = {literal(label)})"
                    for label in _ROW_COUNT_COLUMNS
                },
                null_key_rows="count_if(has_null_key)",
            )
        )

    return union_all(
        count_snapshot_rows(index, table) for index, table in enumerate(LOADED_TABLES)
    )
