"""Parse the two vendor feeds into price bars with local dates and labelled statement figures.

A *response* is the data the vendor returns for one request. Requests can be retried, responses
can arrive out of order and rows can be duplicated, so deduplication uses ids, never arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tickerloom.functions.dates import date_literal, local_date
from tickerloom.functions.numbers import as_money, fits_money
from tickerloom.functions.sql import literal, literals, aliased_columns
from tickerloom.operators.keyed import blockwise_join, last_per_key
from tickerloom.schema import (
    PERIOD_TYPES,
    PRICE_COLUMNS,
    PRICES,
    STATEMENT_TABLES,
    LoadedTable,
)

HISTORY_START = date(2019, 1, 1)

# Sort keys that order responses and bars from oldest to newest.
RESPONSE_ORDER = ("run_date", "fetch_id")
BAR_ORDER = (*RESPONSE_ORDER, "bar_id")

STATEMENT_KEY = ("ticker", "kind", "period_type")
STATEMENT_RESPONSE_KEY = (*STATEMENT_KEY, *RESPONSE_ORDER)
FIGURE_KEY = ("ticker", "period_type", "period_date", "measure")

STATEMENT_DATASET = "concat(kind, '_', period_type)"
HAS_PERIOD = "(exists(cells, cell -> cell.period_end IS NOT NULL) IS TRUE)"

_MEASURE_MAP_ENTRIES = ", ".join(
    f"{literal(f'{table.kind}|{label}')}, {literal(measure)}"
    for table in STATEMENT_TABLES
    for measure, label in table.labels.items()
)


def parse_bars(price_feed: DataFrame) -> DataFrame:
    """Derive each bar's exchange-local date and replace NaN prices with null."""
    return price_feed.selectExpr(
        "bar_id",
        "fetch_id",
        "run_date",
        "ticker",
        f"{local_date('bar_time', 'utc_offset_min')} AS date",
        *(f"nanvl({name}, NULL) AS {name}" for name in PRICE_COLUMNS),
        "volume",
        "dividends",
        "stock_splits",
    )


def in_requested_range(start: date = HISTORY_START) -> str:
    """Build a predicate for bars in ``[start, run_date)``; the run date's bar is incomplete."""
    return f"(date >= {date_literal(start)} AND date < run_date)"


def dedupe_first_wins(price_feed: DataFrame) -> DataFrame:
    """Deduplicate bars by ticker and date, keeping the lowest id and counting distinct ids."""
    first_values = {name: f"min_by({name}, bar_id)" for name in PRICES.value_columns}
    return (
        parse_bars(price_feed)
        .groupBy("ticker", "date")
        .agg(
            *aliased_columns(
                bar_id="min(bar_id)", **first_values, offers="count(DISTINCT bar_id)"
            )
        )
    )


def trim_whitespace(expr: str) -> str:
    """Build a SQL expression that trims the vendor's padding: spaces, tabs and line breaks."""
    return rf"btrim({expr}, ' \t\r\n')"


def parse_statement_lines(statement_feed: DataFrame) -> DataFrame:
    """Add each statement line's ``label`` and the stored ``measure`` it maps to, if any."""
    # Income statement labels are used as is; all other labels are trimmed.
    label_expr = f"IF(kind = 'income', line_item, {trim_whitespace('line_item')})"
    return statement_feed.selectExpr("*", f"{label_expr} AS label").selectExpr(
        "*",
        f"try_element_at(map({_MEASURE_MAP_ENTRIES}), concat(kind, '|', label)) AS measure",
    )


def select_measure_lines(statement_feed: DataFrame) -> DataFrame:
    """Return the statement lines that map to a stored measure."""
    return parse_statement_lines(statement_feed).filter("measure IS NOT NULL")


def explode_cells(labelled_lines: DataFrame) -> DataFrame:
    """Return one row per cell that has a period end, with its 1-based position in the line."""
    line_columns = ("line_id", *STATEMENT_RESPONSE_KEY, "label", "measure")
    return (
        labelled_lines.selectExpr(
            *line_columns, "posexplode_outer(cells) AS (place, cell)"
        )
        .filter("cell.period_end IS NOT NULL")
        .selectExpr(
            *line_columns,
            "place + 1 AS cell_no",
            "cell.period_end AS period_date",
            "cell.amount",
        )
    )


def extract_figures(labelled_lines: DataFrame) -> DataFrame:
    """Return one amount per response, label and period.

    Duplicates resolve to the first cell of the first line, even if its amount is missing.
    """
    # A single numeric sort key allows hash aggregation; a struct would force a sort.
    sort_key = f"CAST(line_id AS decimal(19,0)) * {2**31} + cell_no"
    return (
        explode_cells(labelled_lines)
        .groupBy(*STATEMENT_RESPONSE_KEY, "label", "measure", "period_date")
        .agg(*aliased_columns(amount=f"min_by(amount, {sort_key})"))
    )


def extract_money_figures(labelled_lines: DataFrame) -> DataFrame:
    """Return the figures whose amounts fit the money type, cast to that type."""
    valid_figures = extract_figures(labelled_lines).filter(fits_money("amount"))
    amount_expr = f"{as_money('amount')} AS amount"
    return valid_figures.selectExpr(*FIGURE_KEY, "kind", *RESPONSE_ORDER, amount_expr)


def get_latest_figures(labelled_lines: DataFrame) -> DataFrame:
    """Return the latest valid figure per ticker, period and measure."""
    return last_per_key(
        extract_money_figures(labelled_lines), FIGURE_KEY, RESPONSE_ORDER
    )


def transpose_statements(statement_feed: DataFrame) -> DataFrame:
    """Transpose each latest non-empty statement to one row per period with a line item array."""
    latest_responses = last_per_key(
        statement_feed.filter(HAS_PERIOD).selectExpr(*STATEMENT_RESPONSE_KEY),
        STATEMENT_KEY,
        RESPONSE_ORDER,
    )
    latest_lines = blockwise_join(
        statement_feed, latest_responses, STATEMENT_RESPONSE_KEY, "line_id"
    )
    # One entry per distinct label in a response, so the vendor's label set bounds the array size.
    line_items_expr = """sort_array(collect_list(struct(label, amount))
               FILTER (WHERE label IS NOT NULL AND amount IS NOT NULL))"""
    return (
        extract_figures(parse_statement_lines(latest_lines))
        .selectExpr(
            *STATEMENT_KEY, "period_date", "label", f"{as_money('amount')} AS amount"
        )
        .groupBy(*STATEMENT_KEY, "period_date")
        .agg(*aliased_columns(line_items=line_items_expr))
        .selectExpr(
            *STATEMENT_KEY,
            "period_date",
            "size(line_items) AS item_count",
            "line_items",
        )
    )


def summarize_price_responses(
    price_feed: DataFrame, start: date = HISTORY_START
) -> DataFrame:
    """Return one row per price response, flagging whether it has a bar in the requested range."""
    return (
        parse_bars(price_feed)
        .groupBy(
            "ticker", *aliased_columns(dataset=literal(PRICES.kind)), *RESPONSE_ORDER
        )
        .agg(*aliased_columns(has_rows=f"bool_or({in_requested_range(start)})"))
    )


def summarize_statement_responses(statement_feed: DataFrame) -> DataFrame:
    """Return one row per annual or quarterly response, flagging whether it has any period."""
    return (
        statement_feed.filter(f"period_type IN ({literals(PERIOD_TYPES)})")
        .groupBy("ticker", *aliased_columns(dataset=STATEMENT_DATASET), *RESPONSE_ORDER)
        .agg(*aliased_columns(has_rows=f"bool_or({HAS_PERIOD})"))
    )


def build_expected_datasets(
    tickers: DataFrame, tables: Sequence[LoadedTable]
) -> DataFrame:
    """Return one row per ticker and dataset expected from a complete collection run."""
    datasets = literals(dataset for table in tables for dataset in table.datasets)
    return tickers.selectExpr("ticker", f"explode(array({datasets})) AS dataset")
