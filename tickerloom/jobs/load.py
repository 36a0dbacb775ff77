"""Load staged runs into the store: strict validation, first write wins, atomic per run and table.

Within a run, tables load in order. One invalid row fails its table and skips the run's remaining
tables; earlier tables stay committed and later runs continue.

Validation does not depend on earlier loads, so all runs are parsed and validated in one pass. New
rows for all tables are selected together and written to one folder per table and run. Only the
commits, which move no data, happen one run and table at a time.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame

from tickerloom.functions.sql import aliased_columns
from tickerloom.jobs.inserts import (
    UncommittedRows,
    filter_by_date_range,
    write_uncommitted_rows,
)
from tickerloom.jobs.offers import CANDIDATE_ORDER, StagedFiles, read_pending_candidates
from tickerloom.jobs.prepare import migrate_money_columns
from tickerloom.jobs.runs import get_committed_loads, load_progress_entry, tuple_in
from tickerloom.operators.keyed import build_day_bitmaps, union_all, select_new_rows
from tickerloom.operators.ordered import with_row_index
from tickerloom.plans import staged
from tickerloom.schema import (
    COMPANIES,
    FILE_REPORT,
    LOADED_TABLES,
    OPERATING_METRICS,
    PRICES,
    LoadedTable,
)
from tickerloom.session import ScratchSpace
from tickerloom.sources.store import Store

log = logging.getLogger(__name__)

COMMITTED = "committed"
FAILED = "failed"
SKIPPED = "skipped"


@dataclass
class LoadAttempt:
    """One attempt to load a run's pending files into one table."""

    run_date: date
    table_name: str
    attempt: int = 0
    status: str = COMMITTED
    file_count: int = 0
    offered_rows: int = 0
    invalid_rows: int = 0
    added_rows: int = 0
    broken_rules: list[str] = field(default_factory=list)
    first_invalid_file: str | None = None
    first_date: date | None = None
    last_date: date | None = None

    @property
    def reason(self) -> str | None:
        """The reason the load failed or was skipped, or None if it committed."""
        if self.status == FAILED:
            rules = ", ".join(self.broken_rules)
            return f"{self.invalid_rows} invalid rows ({rules}), first in {self.first_invalid_file}"
        return "an earlier table of the run failed" if self.status == SKIPPED else None


def load_runs(
    store: Store,
    files: StagedFiles,
    tables: Sequence[LoadedTable] = LOADED_TABLES,
    *,
    collected: bool = False,
    before_each: Callable[[LoadAttempt], None] | None = None,
) -> list[LoadAttempt]:
    """Load all pending files and return the load attempts in the order they were finalized.

    A file is never loaded into the same table twice, and loads with no remaining work are omitted
    from the result. Call this again to resume an interrupted job or to pick up added or replaced
    files. ``FILE_REPORT`` records each file's row counts and rule violations. ``before_each`` is
    called just before each load is finalized; if it raises, the job stops there.

    Set ``collected`` for files from ``StagingArea.files``. They have no null keys, so reloading
    them is idempotent, and they are named after tracked tickers. In this mode a ticker never
    affects file routing (as "balance" otherwise would) or fails the length check.
    """
    for table in (COMPANIES, *tables):
        store[table].require()
    with ScratchSpace(store.spark) as scratch:
        candidates_df = read_pending_candidates(
            store, files, tables, scratch, collected=collected
        )
        candidates_df = scratch.materialize(candidates_df.drop("line"), "offered-rows")
        loads = plan_loads(store, candidates_df, tables)
        _mark_failed_loads(loads)
        if not collected:
            loads = filter_pending_loads(store, loads, tables)
        inserts_df = select_rows_to_insert(store, candidates_df, loads, tables, scratch)
        finalize_loads(
            store, loads, write_uncommitted_rows(store, inserts_df, tables), before_each
        )
    return loads


def load_metrics(store: Store, files: StagedFiles) -> list[LoadAttempt]:
    """Load sector-specific operating metrics, first migrating stored revenue to support cents."""
    store[OPERATING_METRICS].require()
    migrate_money_columns(store, [OPERATING_METRICS])
    return load_runs(store, files, [OPERATING_METRICS])


def plan_loads(
    store: Store, candidates_df: DataFrame, tables: Sequence[LoadedTable]
) -> list[LoadAttempt]:
    """Append per-file statistics to ``FILE_REPORT`` and return each run's loads in commit order."""
    attempt = store[FILE_REPORT].progress.get("attempts", 0) + 1
    totals_df = (
        store[FILE_REPORT]
        .append(
            _build_file_report(store, candidates_df, attempt), {"attempts": attempt}
        )
        .groupBy("run_date", "table_name")
        .agg(
            *aliased_columns(
                file_count="count(*)",
                offered_rows="sum(offered_rows)",
                invalid_rows="sum(invalid_rows)",
                first_invalid_file="min(file_name) FILTER (WHERE invalid_rows > 0)",
                # collect_set stays small: six rules produce at most 64 distinct lists.
                broken_rules="sort_array(array_distinct(flatten(collect_set(broken_rules))))",
                first_date="min(first_date)",
                last_date="max(last_date)",
            )
        )
    )
    loads_by_key = {
        row[:2]: LoadAttempt(attempt=attempt, **row.asDict())
        for row in totals_df.collect()
    }
    return [
        loads_by_key.get((run_date, table.name))
        or LoadAttempt(run_date, table.name, attempt)
        for run_date in sorted({run_date for run_date, _ in loads_by_key})
        for table in tables
    ]


def filter_pending_loads(
    store: Store, loads: Sequence[LoadAttempt], tables: Sequence[LoadedTable]
) -> list[LoadAttempt]:
    """Drop loads that have no files and would only recommit an already committed run."""
    committed_keys = {
        (run_date, table_name)
        for run_date, table_name, _ in get_committed_loads(store, tables)
    }
    return [
        load
        for load in loads
        if load.file_count
        or load.status != COMMITTED
        or (load.run_date, load.table_name) not in committed_keys
    ]


def select_rows_to_insert(
    store: Store,
    candidates_df: DataFrame,
    loads: Sequence[LoadAttempt],
    tables: Sequence[LoadedTable],
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the new rows of accepted loads, numbered consecutively by table in ``offer_no``."""
    accepted_loads = [
        load for load in loads if load.status == COMMITTED and load.first_date
    ]
    is_accepted = tuple_in(
        ["run_date", "table_name"],
        ((load.run_date, load.table_name) for load in accepted_loads),
    )
    accepted_df = candidates_df.filter(f"row_no IS NOT NULL AND {is_accepted}").select(
        *CANDIDATE_ORDER, *staged.STAGED_ROW_KEY, *staged.STAGED_VALUE_COLUMNS
    )
    if not accepted_loads:
        return accepted_df.selectExpr("*", "0L AS offer_no")

    def read_existing_keys(table: LoadedTable) -> DataFrame:
        table_loads = [load for load in accepted_loads if load.table_name == table.name]
        first_date = min((load.first_date for load in table_loads), default=None)
        last_date = max((load.last_date for load in table_loads), default=None)
        stored_df = filter_by_date_range(
            store[table].read(), table, first_date, last_date
        )
        keys_df = stored_df.selectExpr(*staged.staged_key_exprs(table))
        return build_day_bitmaps(
            keys_df, staged.STAGED_ROW_KEY, "row_date", dense=table is PRICES
        )

    existing_keys_df = union_all(map(read_existing_keys, tables))
    inserts_df = select_new_rows(
        accepted_df,
        existing_keys_df,
        staged.STAGED_ROW_KEY,
        *CANDIDATE_ORDER,
        day="row_date",
    )
    # Materialize first: a sort reads its input twice, which would repeat the existing key lookup.
    inserts_df = scratch.materialize(inserts_df, "new-rows")
    return with_row_index(
        inserts_df.orderBy("table_name", *CANDIDATE_ORDER), "offer_no", scratch
    )


def finalize_loads(
    store: Store,
    loads: Sequence[LoadAttempt],
    uncommitted_by_table: Mapping[str, UncommittedRows],
    before_each: Callable[[LoadAttempt], None] | None = None,
) -> None:
    """Commit accepted loads sequentially and log the reason for each failed or skipped load."""
    for load in loads:
        if before_each:
            before_each(load)
        log_prefix = f"{load.run_date}, {load.table_name}"
        if load.status == COMMITTED:
            _commit_load(store, load, uncommitted_by_table[load.table_name])
            log.info(
                "%s: added %d of %d rows.",
                log_prefix,
                load.added_rows,
                load.offered_rows,
            )
        else:
            log.warning("%s: %s, %s.", log_prefix, load.status, load.reason)


def _build_file_report(
    store: Store, candidates_df: DataFrame, attempt: int
) -> DataFrame:
    file_key = (*staged.FILE_COLUMNS, "table_name", "digest")
    # Pre-aggregate before joining companies. Most files have one ticker, so they reduce to one row.
    per_ticker_df = candidates_df.groupBy(*file_key, "ticker", *staged.ROW_RULES).agg(
        *aliased_columns(
            row_count="count(row_no)",
            first_date="min(row_date)",
            last_date="max(row_date)",
        )
    )
    return (
        staged.check_tickers(per_ticker_df, store[COMPANIES].read())
        .groupBy(*file_key)
        .agg(
            *aliased_columns(
                attempt=str(attempt),
                offered_rows="sum(row_count)",
                invalid_rows=f"sum(IF({staged.IS_INVALID}, row_count, 0))",
                broken_rules=staged.broken_rules("bool_or({})"),
                first_date="min(first_date)",
                last_date="max(last_date)",
            )
        )
    )


def _mark_failed_loads(loads: Sequence[LoadAttempt]) -> None:
    failed_runs = set()
    for load in loads:
        if load.run_date in failed_runs:
            load.status = SKIPPED
        elif load.invalid_rows:
            load.status = FAILED
            failed_runs.add(load.run_date)


def _commit_load(store: Store, load: LoadAttempt, new_rows: UncommittedRows) -> None:
    load.added_rows = new_rows.counts.get(load.run_date, 0)
    folders = []
    progress = load_progress_entry(load.run_date, load.attempt, load.added_rows)
    if load.added_rows:
        folders.append(new_rows.folder_of(load.run_date))
        progress |= new_rows.progress
    store[new_rows.table].commit(folders, new_rows.columns, progress)
