"""A permissive load that quarantines invalid rows, so one bad file doesn't block the others."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickerloom.functions.sql import all_not_null
from tickerloom.jobs.inserts import write_uncommitted_rows
from tickerloom.jobs.load import (
    finalize_loads,
    plan_loads,
    filter_pending_loads,
    select_rows_to_insert,
)
from tickerloom.jobs.offers import StagedFiles, read_pending_candidates
from tickerloom.plans import staged
from tickerloom.plans.staged import IS_INVALID, STAGED_ROW_KEY
from tickerloom.schema import COMPANIES, LOADED_TABLES, LoadedTable
from tickerloom.session import ScratchSpace, materialize
from tickerloom.sources.store import Store

# Table of invalid rows, with their source file, row number, raw text and rule violations.
QUARANTINE = "quarantined_rows"

_ROW_KEY = ("file_id", "table_name", "row_no")


def load_with_quarantine(
    store: Store, files: StagedFiles, tables: Sequence[LoadedTable] = LOADED_TABLES
) -> DataFrame:
    """Load all valid rows from ``files`` and append the invalid rows to ``QUARANTINE``.

    Returns each candidate row's ``outcome``: quarantined, already_stored, duplicate or inserted.
    Each table skips files it has already committed, whether in a strict or a permissive load.
    """
    for table in (COMPANIES, *tables):
        store[table].require()
    with ScratchSpace(store.spark) as scratch:
        parsed_df = scratch.materialize(
            read_pending_candidates(store, files, tables, scratch), "offered-rows"
        )
        unknown_tickers_df = staged.find_unknown_tickers(
            parsed_df, store[COMPANIES].read()
        )
        candidates_df = staged.flag_unknown_tickers(
            parsed_df, scratch.materialize(unknown_tickers_df, "unknown-tickers")
        )
        loads = filter_pending_loads(
            store, plan_loads(store, parsed_df, tables), tables
        )
        inserts_df = select_rows_to_insert(
            store, candidates_df.filter(f"NOT {IS_INVALID}"), loads, tables, scratch
        )
        uncommitted_by_table = write_uncommitted_rows(store, inserts_df, tables)
        # Commit the quarantine first: once a table commits, its files are never reprocessed.
        _quarantine_invalid_rows(store, candidates_df)
        finalize_loads(store, loads, uncommitted_by_table)
        return materialize(
            _classify_outcomes(candidates_df, inserts_df), "row-outcomes"
        )


def _quarantine_invalid_rows(store: Store, candidates_df: DataFrame) -> None:
    """Append invalid rows, skipping any already quarantined by an interrupted attempt."""
    error_columns = (
        "table_name",
        "row_no",
        "line",
        f"{staged.broken_rules()} AS broken_rules",
    )
    invalid_df = candidates_df.filter(IS_INVALID).selectExpr(
        *staged.FILE_COLUMNS, *error_columns, "digest"
    )
    quarantine = store[QUARANTINE]
    quarantine.create(dict(invalid_df.dtypes))
    quarantine.append(
        invalid_df.join(
            quarantine.read(), ["digest", "table_name", "row_no"], "left_anti"
        )
    )


def _classify_outcomes(candidates_df: DataFrame, inserts_df: DataFrame) -> DataFrame:
    """Label each candidate's outcome. A valid key absent from ``inserts_df`` was already stored."""
    is_valid_keyed = f"NOT {IS_INVALID} AND {all_not_null(STAGED_ROW_KEY)}"
    candidate_id = "struct(file_id, row_no)"
    keyed_df = (
        candidates_df.filter(is_valid_keyed)
        .join(
            inserts_df.selectExpr(*STAGED_ROW_KEY, f"{candidate_id} AS winner"),
            list(STAGED_ROW_KEY),
            "left",
        )
        .selectExpr(
            *_ROW_KEY,
            f"""CASE WHEN winner IS NULL THEN 'already_stored'
                     WHEN winner = {candidate_id} THEN 'inserted'
                     ELSE 'duplicate' END AS outcome""",
        )
    )
    invalid_or_null_key_df = candidates_df.filter(
        f"row_no IS NOT NULL AND NOT ({is_valid_keyed})"
    ).selectExpr(*_ROW_KEY, f"IF({IS_INVALID}, 'quarantined', 'inserted') AS outcome")
    return keyed_df.unionByName(invalid_or_null_key_df)
