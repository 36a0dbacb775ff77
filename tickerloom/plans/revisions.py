"""Detect restated figures and revised closing prices that a first-write-wins store ignores."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from tickerloom.functions.dates import date_literal
from tickerloom.functions.numbers import as_price, fits_price, as_wide_decimal
from tickerloom.functions.sql import literal, aliased_columns, all_not_null
from tickerloom.operators.keyed import last_per_key, union_all
from tickerloom.plans import feeds
from tickerloom.plans.feeds import BAR_ORDER, FIGURE_KEY
from tickerloom.plans.reports import filter_company_periods
from tickerloom.schema import CASH_FLOWS, PERIOD_KEY, LoadedTable

# The vendor's label for write-downs in the cash-flow statement. This line item is not loaded.
IMPAIRMENT_LABEL = "Asset Impairment Charge"


def union_stored_statements(
    stored_tables: Mapping[LoadedTable, DataFrame],
) -> DataFrame:
    """Union stored statements into one schema with ``kind`` and an ``amounts`` map by measure.

    Rows with a null in any key column are dropped.
    """

    def to_common_schema(table: LoadedTable, df: DataFrame) -> DataFrame:
        map_entries = ", ".join(
            f"{literal(name)}, {name}" for name in table.money_columns
        )
        return df.filter(all_not_null(PERIOD_KEY)).selectExpr(
            f"{literal(table.kind)} AS kind",
            *PERIOD_KEY,
            f"map({map_entries}) AS amounts",
        )

    return union_all(to_common_schema(table, df) for table, df in stored_tables.items())


def ignored_restatements(
    statement_feed: DataFrame, stored_tables: Mapping[LoadedTable, DataFrame]
) -> DataFrame:
    """Find stored amounts that are null or differ from the vendor's latest figures."""
    return (
        feeds.get_latest_figures(feeds.select_measure_lines(statement_feed))
        .join(union_stored_statements(stored_tables), ["kind", *PERIOD_KEY])
        .selectExpr("*", "amounts[measure] AS stored_amount")
        .filter("stored_amount IS DISTINCT FROM amount")
        .selectExpr(
            *FIGURE_KEY,
            "stored_amount",
            "amount AS vendor_amount",
            f"{as_wide_decimal('amount - stored_amount')} AS difference",
            "run_date",
        )
    )


def figure_history(statement_feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each figure, with validity intervals based on run dates."""
    figures = feeds.extract_money_figures(feeds.select_measure_lines(statement_feed))
    # Deduplicate to one observation per run date, which bounds each window partition's size.
    observations = last_per_key(figures, (*FIGURE_KEY, "run_date"), ["fetch_id"])
    window = f"PARTITION BY {', '.join(FIGURE_KEY)} ORDER BY run_date"
    return (
        observations.selectExpr("*", f"lag(amount) OVER ({window}) AS amount_before")
        .filter("amount IS DISTINCT FROM amount_before")
        .selectExpr(
            *FIGURE_KEY,
            f"row_number() OVER ({window}) AS version_no",
            "amount",
            "run_date AS valid_from",
            f"lead(run_date) OVER ({window}) AS valid_to",
        )
    )


def get_figures_as_of(history: DataFrame, as_of_date: date) -> DataFrame:
    """Return the figure versions valid on a given date, for backtests without look-ahead bias."""
    as_of = date_literal(as_of_date)
    return history.filter(
        f"valid_from <= {as_of} AND (valid_to IS NULL OR valid_to > {as_of})"
    )


def impairment_adjusted_income(
    income: DataFrame, statement_feed: DataFrame
) -> DataFrame:
    """Classify each annual loss by whether adding back non-cash write-downs eliminates it."""
    impairment_lines = feeds.parse_statement_lines(statement_feed).filter(
        f"kind = {literal(CASH_FLOWS.kind)} AND period_type = 'annual' "
        f"AND label = {literal(IMPAIRMENT_LABEL)}"
    )
    impairments = feeds.get_latest_figures(impairment_lines).selectExpr(
        "ticker", "period_date", "amount AS impairment"
    )
    return (
        filter_company_periods(income)
        .filter("net_income < 0")
        .join(impairments, ["ticker", "period_date"], "left")
        .selectExpr(
            "ticker",
            "period_date",
            "net_income",
            "impairment",
            f"{as_wide_decimal('net_income + impairment')} AS adjusted_net_income",
            """CASE WHEN impairment IS NULL THEN 'unknown'
                    WHEN net_income + impairment >= 0 THEN 'write_down'
                    ELSE 'operations' END AS cause""",
        )
    )


def price_revisions(price_feed: DataFrame, prices: DataFrame) -> DataFrame:
    """Find each ticker and date with multiple distinct vendor closes, and add the stored close."""
    version_struct = f"struct({', '.join(BAR_ORDER)}, close)"
    # Each level is partially aggregated before its shuffle, even if a day has many bars or
    # duplicates.
    distinct_bars = (
        feeds.parse_bars(price_feed)
        .filter(fits_price("close"))
        .selectExpr("ticker", "date", *BAR_ORDER, f"{as_price('close')} AS close")
        .distinct()
    )
    revised_days = (
        distinct_bars.groupBy("ticker", "date")
        .agg(
            *aliased_columns(
                bar_count="count(*)",
                distinct_closes="count(DISTINCT close)",
                first_close=f"min({version_struct}).close",
                last_close=f"max({version_struct}).close",
            )
        )
        .filter("distinct_closes > 1")
    )
    stored_closes = prices.selectExpr("ticker", "date", "close AS stored_close")
    return revised_days.join(stored_closes, ["ticker", "date"], "left")
