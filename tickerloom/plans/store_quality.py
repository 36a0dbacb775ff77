"""Data quality checks for stored tables: consistency, freshness and gaps in the price history."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tickerloom.functions.dates import is_weekday, weekdays_between
from tickerloom.functions.numbers import is_finite
from tickerloom.functions.sql import literal, literals, aliased_columns, names_where
from tickerloom.operators.keyed import union_all
from tickerloom.plans import feeds
from tickerloom.plans.prices import DAILY_WINDOW, CUMULATIVE_WINDOW
from tickerloom.schema import BALANCE, CASH_FLOWS, INCOME, PRICES, FactTable
from tickerloom.session import materialize

PLAUSIBILITY_RULES = {
    PRICES: {
        "nonpositive_price": "least(open, high, low, close) <= 0",
        "high_below_low": "high < low",
        "outside_range": "greatest(open, close) > high OR least(open, close) < low",
        "negative_volume": "volume < 0",
    },
    INCOME: {
        "negative_revenue": "revenue < 0",
        "gross_above_revenue": "gross_profit > revenue",
    },
    BALANCE: {
        "cash_above_assets": "cash > total_assets",
        "claims_above_assets": "total_debt + total_equity > total_assets",
    },
    CASH_FLOWS: {
        "free_cash_flow_mismatch": "free_cash_flow <> operating_cash_flow + capital_expenditure",
    },
}


def implausible_facts(stored_tables: Mapping[FactTable, DataFrame]) -> DataFrame:
    """Find stored rows that pass constraints but fail plausibility rules, one row per violation."""

    def find_violations(table: FactTable, df: DataFrame) -> DataFrame:
        rules = PLAUSIBILITY_RULES[table]
        return df.filter(
            " OR ".join(f"({check})" for check in rules.values())
        ).selectExpr(
            f"{literal(table.name)} AS table_name",
            "id",
            f"explode({names_where(rules)}) AS rule",
            "ticker",
            f"{table.date_column} AS row_date",
        )

    return union_all(find_violations(table, df) for table, df in stored_tables.items())


def store_freshness(
    companies: DataFrame, stored_tables: Mapping[FactTable, DataFrame]
) -> DataFrame:
    """Report coverage per company and table, and the lag in days behind the table's latest date."""
    dated_rows = union_all(
        df.selectExpr(
            "ticker",
            f"{literal(table.name)} AS table_name",
            f"{table.date_column} AS row_date",
            " AND ".join(f"{name} IS NULL" for name in table.value_columns)
            + " AS is_empty",
        )
        for table, df in stored_tables.items()
    )
    coverage = dated_rows.groupBy("ticker", "table_name").agg(
        *aliased_columns(
            row_count="count(*)",
            empty_rows="count_if(is_empty)",
            first_date="min(row_date)",
            last_date="max(row_date)",
        )
    )
    coverage = materialize(coverage, "holdings")
    max_dates = coverage.groupBy("table_name").agg(
        *aliased_columns(newest_date="max(last_date)")
    )
    table_names = f"array({literals(table.name for table in stored_tables)})"
    return (
        companies.selectExpr("ticker", f"explode({table_names}) AS table_name")
        .join(coverage, ["ticker", "table_name"], "left")
        # Safe to broadcast: one row per table.
        .join(broadcast(max_dates), "table_name", "left")
        .selectExpr(
            "ticker",
            "table_name",
            "coalesce(row_count, 0) AS row_count",
            "coalesce(empty_rows, 0) AS empty_rows",
            "first_date",
            "last_date",
            "datediff(newest_date, last_date) AS days_behind",
        )
    )


def price_gaps(
    prices: DataFrame, price_feed: DataFrame, min_weekdays: int = 3
) -> DataFrame:
    """Find gaps in each stored price history and count the weekdays the feed could backfill.

    Stored and feed dates are unioned into one timeline, so a running count replaces a range join.
    """
    stored_days = prices.filter("ticker IS NOT NULL").selectExpr(
        "ticker", "date", "true AS stored"
    )
    feed_days = (
        feeds.parse_bars(price_feed)
        .filter(f"{is_finite('close')} AND {is_weekday('date')}")
        .selectExpr("ticker", "date", "false AS stored")
    )
    timeline = (
        stored_days.unionByName(feed_days)
        .groupBy("ticker", "date")
        .agg(*aliased_columns(stored="bool_or(stored)"))
    )
    return (
        timeline.selectExpr(
            "*", f"count_if(NOT stored) OVER ({CUMULATIVE_WINDOW}) AS fillable_so_far"
        )
        .filter("stored")
        .selectExpr(
            "ticker",
            f"lag(date) OVER ({DAILY_WINDOW}) AS after_date",
            "date AS before_date",
            f"fillable_so_far - lag(fillable_so_far) OVER ({DAILY_WINDOW}) AS fillable_days",
        )
        .selectExpr(
            "ticker",
            "after_date",
            "before_date",
            f"{weekdays_between('after_date', 'before_date')} AS missing_weekdays",
            "fillable_days",
        )
        .filter(f"missing_weekdays >= {min_weekdays:d}")
    )
