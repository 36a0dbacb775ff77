"""Roll back a run that was loaded into the store by mistake.

Loads are first-write-wins, so a bad run both inserts its own rows and blocks later corrections. A
withdrawal leaves each table as if the run had never been loaded.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame

from tickerloom.functions.dates import date_literal
from tickerloom.functions.sql import literal, all_not_null
from tickerloom.jobs.inserts import UncommittedRows, write_uncommitted_rows
from tickerloom.jobs.offers import (
    CANDIDATE_ORDER,
    StagedFiles,
    read_committed_candidates,
)
from tickerloom.jobs.runs import (
    get_committed_loads,
    in_runs,
    withdrawal_progress_entry,
    get_withdrawn_runs,
)
from tickerloom.operators.keyed import first_per_key, union_all
from tickerloom.operators.ordered import with_row_index
from tickerloom.plans import staged
from tickerloom.plans.staged import STAGED_ROW_KEY
from tickerloom.schema import LOADED_TABLES, MONEY, PRICES, LoadedTable
from tickerloom.session import ScratchSpace, run_concurrently
from tickerloom.sources.folder import HadoopFolder
from tickerloom.sources.store import Store


def withdrawn_table_name(table: LoadedTable) -> str:
    """Return the name of the archive table for rows withdrawn from ``table``."""
    return f"withdrawn_{table.name}"


def withdraw_run(
    store: Store,
    run_date: date,
    files: StagedFiles,
    tables: Sequence[LoadedTable] = LOADED_TABLES,
) -> None:
    """Delete a run's rows and backfill each key from the earliest other load that contained it.

    Candidate rows are re-read from ``files``, so pass every file the store was loaded from. Each
    table is updated in one commit, which also blocks the run from being reloaded into it. The call
    is idempotent: a retry completes an interrupted withdrawal and is otherwise a no-op.
    """
    pending_tables = [
        table for table in tables if run_date not in get_withdrawn_runs(store, [table])
    ]
    replacements = {table.name: UncommittedRows(table) for table in pending_tables}
    if get_committed_loads(store, pending_tables):
        with ScratchSpace(store.spark) as scratch:
            replacement_df = _find_replacement_rows(
                store, run_date, files, pending_tables, scratch
            )
            replacements = write_uncommitted_rows(store, replacement_df, pending_tables)
    run_concurrently(
        store.spark,
        lambda rows: _replace_run_rows(store, run_date, rows),
        replacements.values(),
    )


def describe_withdrawals(
    store: Store, tables: Sequence[LoadedTable] = LOADED_TABLES
) -> DataFrame:
    """Return each withdrawn row's headline amount with the current run and amount for its key."""

    def describe_table(table: LoadedTable) -> DataFrame:
        amount_expr = f"CAST({table.headline} AS {MONEY})"
        old_df = (
            store[withdrawn_table_name(table)]
            .read()
            .selectExpr(*table.key, f"{amount_expr} AS old_amount")
        )
        loaded_df = (
            store[table].read(loaded_run="date").filter("loaded_run IS NOT NULL")
        )
        new_df = loaded_df.selectExpr(
            *table.key, "loaded_run AS new_run", f"{amount_expr} AS new_amount"
        )
        joined_df = old_df.filter(all_not_null(table.key)).join(
            new_df, list(table.key), "left"
        )
        return union_all(
            [joined_df, old_df.filter(f"NOT {all_not_null(table.key)}")]
        ).selectExpr(
            f"{literal(table.name)} AS table_name",
            "ticker",
            f"{table.date_column} AS row_date",
            "string(NULL) AS period_type" if table is PRICES else "period_type",
            "old_amount",
            "new_run",
            "new_amount",
        )

    return union_all(map(describe_table, tables))


def _read_run_rows(store: Store, table: LoadedTable, run_date: date) -> DataFrame:
    return (
        store[table]
        .read(loaded_run="date")
        .filter(f"loaded_run = {date_literal(run_date)}")
    )


def _find_replacement_rows(
    store: Store,
    run_date: date,
    files: StagedFiles,
    tables: Sequence[LoadedTable],
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the first valid candidate from the remaining loads for each key the run inserted."""
    run_keys_df = union_all(
        _read_run_rows(store, table, run_date).selectExpr(
            *staged.staged_key_exprs(table)
        )
        for table in tables
    ).filter(all_not_null(STAGED_ROW_KEY))
    candidates_df = (
        read_committed_candidates(store, files, tables, scratch)
        .filter(f"NOT {in_runs({run_date, *get_withdrawn_runs(store, tables)})}")
        .join(
            scratch.materialize(run_keys_df, "freed-keys"),
            list(STAGED_ROW_KEY),
            "left_semi",
        )
        # Revalidate, because a lenient load commits its files but skips their invalid rows.
        .filter(f"NOT ({' OR '.join(staged.ROW_RULES)})")
        .select(*CANDIDATE_ORDER, *STAGED_ROW_KEY, *staged.STAGED_VALUE_COLUMNS)
    )
    replacement_df = first_per_key(candidates_df, STAGED_ROW_KEY, CANDIDATE_ORDER)
    return with_row_index(
        replacement_df.orderBy("table_name", *CANDIDATE_ORDER), "offer_no", scratch
    )


def _replace_run_rows(
    store: Store, run_date: date, replacements: UncommittedRows
) -> None:
    """Archive the run's rows, then rewrite only the folders that contain them."""
    spark = store.spark
    table = replacements.table
    progress_entry = withdrawal_progress_entry(run_date)
    withdrawn_df = _read_run_rows(store, table, run_date)
    archive_table = store[withdrawn_table_name(table)]
    if not progress_entry.keys() <= archive_table.progress.keys():
        archive_table.append(withdrawn_df, progress_entry)

    folders_df = withdrawn_df.selectExpr(
        "regexp_replace(_metadata.file_path, '/[^/]*$', '')"
    ).distinct()
    affected_folders = [
        HadoopFolder(spark, unquote(folder)).uri for (folder,) in folders_df.collect()
    ]
    new_folders = list(map(replacements.folder_of, replacements.counts))
    affected_df = spark.read.schema(withdrawn_df.schema).parquet(*affected_folders)
    # These folders contain other rows only after a compaction.
    retained_df = affected_df.filter(
        f"loaded_run IS DISTINCT FROM {date_literal(run_date)}"
    )
    if not retained_df.isEmpty():
        new_folders.append(store[table].write(retained_df))
    store[table].substitute(affected_folders, new_folders, progress_entry)
