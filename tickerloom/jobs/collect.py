"""Convert vendor responses into staged CSV files for each ticker and dataset.

A retry or a later run overwrites the file from an earlier response. The job therefore selects
the latest usable response per file first, then writes only those, for all runs at once.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tickerloom.functions.sql import literal, literals
from tickerloom.jobs.staging_area import StagingArea
from tickerloom.operators.keyed import blockwise_join, last_per_key, union_all
from tickerloom.plans import csv_files, feeds
from tickerloom.plans.csv_files import RESPONSE_KEY
from tickerloom.plans.feeds import RESPONSE_ORDER
from tickerloom.schema import LOADED_TABLES, PRICES, LoadedTable
from tickerloom.sources.staging import DATASET

log = logging.getLogger(__name__)


def collect(
    staging: StagingArea,
    tickers: DataFrame | Sequence[str],
    *,
    price_feed: DataFrame | None = None,
    statement_feed: DataFrame | None = None,
    tables: Sequence[LoadedTable] = LOADED_TABLES,
    start: date = feeds.HISTORY_START,
    folder_per_run: bool = True,
    bundled: bool = False,
) -> None:
    """Stage the datasets of ``tables`` for a ticker list or a DataFrame with one row per ticker.

    Prices before ``start`` are dropped. With ``folder_per_run`` each run gets a subfolder.
    Otherwise all runs share one folder, where each file holds the latest non-empty response.
    An existing file is overwritten only if the feeds have a response at least as recent.

    If ``bundled``, many tickers share each file on disk to avoid creating millions of small files.
    """
    statement_tables = [table for table in tables if table is not PRICES]
    if (PRICES in tables and price_feed is None) or (
        statement_tables and statement_feed is None
    ):
        raise ValueError("A feed for the requested tables is missing.")
    if not isinstance(tickers, DataFrame):
        tickers = staging.spark.createDataFrame(
            [(name,) for name in set(tickers)], "ticker string"
        )

    responses, lines = [], []
    if PRICES in tables:
        responses.append(feeds.summarize_price_responses(price_feed, start))
    if statement_tables:
        statement_feed = statement_feed.filter(
            f"kind IN ({literals(t.kind for t in statement_tables)})"
        )
        responses.append(feeds.summarize_statement_responses(statement_feed))

    subfolder = "string(run_date)" if folder_per_run else "''"
    expected_datasets = feeds.build_expected_datasets(tickers, tables)
    selected_responses = _plan_collection(
        staging, expected_datasets, union_all(responses), subfolder
    )

    def filter_to_selected(df: DataFrame, dataset: str, id_column: str) -> DataFrame:
        labelled_df = df.selectExpr("*", f"{dataset} AS dataset")
        return blockwise_join(labelled_df, selected_responses, RESPONSE_KEY, id_column)

    if PRICES in tables:
        bars = feeds.parse_bars(price_feed).filter(feeds.in_requested_range(start))
        bars = filter_to_selected(
            bars.drop("dividends", "stock_splits"), literal(PRICES.kind), "bar_id"
        )
        lines.append(
            csv_files.build_price_lines(
                bars.selectExpr("*", f"{subfolder} AS subfolder")
            )
        )
    if statement_tables:
        line_items = filter_to_selected(
            statement_feed, feeds.STATEMENT_DATASET, "line_id"
        )
        lines.append(
            csv_files.build_statement_lines(line_items, statement_tables, subfolder)
        )

    staging.folder.write(lines, csv_files.HEADERS, bundled=bundled)
    log.info(
        "Staged files in %s; rows saved and feeds skipped are in its _log.",
        staging.path,
    )


def _plan_collection(
    staging: StagingArea,
    expected_datasets: DataFrame,
    responses: DataFrame,
    subfolder: str,
) -> DataFrame:
    """Return the latest non-empty response per file, and log staged, empty and absent responses."""
    # Deduplicate non-empty responses per file. Empty ones get a unique key so that all are logged.
    candidates = responses.selectExpr(
        "*",
        f"{subfolder} AS subfolder",
        "IF(has_rows, NULL, struct(run_date, fetch_id)) AS empty_response",
    )
    deduplicated_df = last_per_key(
        candidates, (*DATASET, "empty_response"), RESPONSE_ORDER
    )
    log_entries = staging.response_log.append(
        expected_datasets.join(
            deduplicated_df, ["ticker", "dataset"], "left"
        ).selectExpr(
            f"{staging.response_log.version + 1} AS collection_no",
            "subfolder",
            *RESPONSE_KEY,
            "CASE has_rows WHEN true THEN 'staged' WHEN false THEN 'empty' ELSE 'absent' END "
            "AS outcome",
        )
    )
    return log_entries.filter("outcome = 'staged'").select(*RESPONSE_KEY)
