"""Read candidate rows from staged files without shuffling file contents.

A file is identified by a ``digest`` of its staging path and content. Each digest is loaded once
per table, regardless of when it arrives, so a replaced file is treated as a new file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickerloom.functions.csv_text import unescape_cell
from tickerloom.functions.sql import let, aliased_columns
from tickerloom.jobs.runs import (
    get_committed_loads,
    in_runs,
    read_loaded_files,
    tuple_in,
    get_withdrawn_runs,
)
from tickerloom.plans import staged
from tickerloom.schema import LoadedTable
from tickerloom.session import ScratchSpace
from tickerloom.sources.staging import StagingFolder
from tickerloom.sources.store import Store

# A DataFrame with one row per file, a staging folder, or a staging folder path.
StagedFiles = DataFrame | StagingFolder | str

# Deduplication order: the first candidate for each key is kept.
CANDIDATE_ORDER = ("run_date", "file_name", "part", "file_id", "row_no")

_LOAD_KEY = ["run_date", "table_name"]
_FILE_VERSION_KEY = ["table_name", "digest"]


def read_pending_candidates(
    store: Store,
    files: StagedFiles,
    tables: Sequence[LoadedTable],
    scratch: ScratchSpace,
    *,
    collected: bool = False,
) -> DataFrame:
    """Read rows from files not yet committed to their target table, excluding withdrawn runs.

    An empty or unrouted file produces a single row with a null ``row_no``.
    """
    not_withdrawn = f"NOT {in_runs(get_withdrawn_runs(store, tables))}"
    folder, routed_df = _route_staged_files(
        store, files, tables, scratch, not_withdrawn, collected
    )
    if collected:
        candidates_df = _parse_routed_files(routed_df, tables)
        ticker_expr = f"{unescape_cell('ticker')} AS ticker"
        return candidates_df.selectExpr(
            "* EXCEPT (ticker, too_long)", ticker_expr, "false AS too_long"
        )
    if not get_committed_loads(store, tables):
        return _parse_routed_files(routed_df, tables)

    file_status_df = (
        _with_digest(routed_df)
        .drop("body")
        .join(read_loaded_files(store, tables), _FILE_VERSION_KEY, "left")
    )
    file_status_df = scratch.materialize(file_status_df, "marked-files")
    if folder:
        pending_files_df = file_status_df.filter("loaded_run IS NULL").drop(
            "file_id", "digest", "loaded_run"
        )
        return _parse_routed_files(folder.read(pending_files_df), tables)

    # Files in a DataFrame cannot be read individually, so filter out loads with no new files. If a
    # load mixes committed and new files, drop the committed files' rows after parsing.
    count_exprs = aliased_columns(
        old="count(loaded_run)", new="count_if(loaded_run IS NULL)"
    )
    pending_loads = (
        file_status_df.groupBy(*_LOAD_KEY).agg(*count_exprs).filter("new > 0").collect()
    )
    candidates_df = _parse_routed_files(
        routed_df.filter(tuple_in(_LOAD_KEY, (load[:2] for load in pending_loads))),
        tables,
    )
    if not any(load.old for load in pending_loads):
        return candidates_df
    loaded_files_df = file_status_df.filter("loaded_run IS NOT NULL").select(
        *_FILE_VERSION_KEY, "loaded_run"
    )
    return (
        candidates_df.join(loaded_files_df, _FILE_VERSION_KEY, "left")
        .filter("loaded_run IS NULL")
        .drop("loaded_run")
    )


def read_committed_candidates(
    store: Store,
    files: StagedFiles,
    tables: Sequence[LoadedTable],
    scratch: ScratchSpace,
) -> DataFrame:
    """Read rows from committed files, with ``run_date`` set to the run that loaded them."""
    _, routed_df = _route_staged_files(
        store, files, tables, scratch, "true", collected=False
    )
    candidates_df = (
        _parse_routed_files(routed_df, tables)
        .filter("row_no IS NOT NULL")
        .drop("run_date", "line")
    )
    loaded_files_df = (
        read_loaded_files(store, tables)
        .groupBy(*_FILE_VERSION_KEY)
        .agg(*aliased_columns(run_date="min(loaded_run)"))
    )
    return candidates_df.join(
        scratch.materialize(loaded_files_df, "loaded-files"), _FILE_VERSION_KEY
    )


def _route_staged_files(
    store: Store,
    files: StagedFiles,
    tables: Sequence[LoadedTable],
    scratch: ScratchSpace,
    run_filter: str,
    collected: bool,
) -> tuple[StagingFolder | None, DataFrame]:
    """Return the staging folder, if any, and a DataFrame with one row per file and target table."""
    if isinstance(files, DataFrame):
        folder, files_df = None, files.filter(run_filter)
        if not collected:
            location_columns = aliased_columns(
                path="concat(run_date, '/', file_name)", part="0L"
            )
            files_df = files_df.select(*staged.FILE_COLUMNS, "body", *location_columns)
    else:
        folder = StagingFolder(store.spark, files) if isinstance(files, str) else files
        files_df = folder.read(
            scratch.materialize(folder.listing(run_filter), "staging-listing")
        )
    routing_predicate = staged.names_dataset if collected else staged.matches_pattern
    return folder, staged.route_files(
        files_df, tables, takes=routing_predicate, keep_unrouted=True
    )


def _with_digest(files_df: DataFrame) -> DataFrame:
    # Codegen would defer a plain expression and rehash the file for each of its rows.
    digest_expr = let(
        "unhex(hashed)", hashed=r"sha2(concat(path, '\u0000', body), 256)"
    )
    return files_df.selectExpr("*", f"{digest_expr} AS digest")


def _parse_routed_files(
    routed_df: DataFrame, tables: Sequence[LoadedTable]
) -> DataFrame:
    body_expr = f"IF(table_name = '{staged.UNROUTED}', '', body) AS body"
    files_df = _with_digest(routed_df).selectExpr(
        *staged.FILE_COLUMNS, "part", *_FILE_VERSION_KEY, body_expr
    )
    candidates_df = staged.offered_rows(files_df, tables, keep_empty_files=True)
    return candidates_df.drop(*(f"text_{slot}" for slot in staged.AMOUNT_SLOTS))
