"""Backtest whether high gross margins predict stock returns, without look-ahead bias."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, product

from tickerloom.functions.sql import aliased_columns
from tickerloom.operators.asof import asof_join
from tickerloom.operators.keyed import union_all
from tickerloom.operators.ordered import compute_value_ranks
from tickerloom.plans.corporate_actions import find_split_days
from tickerloom.plans.prices import filter_positive_closes
from tickerloom.plans.reports import GROSS_MARGIN, filter_company_periods
from tickerloom.session import materialize

_NUM_PORTFOLIOS = 5


def margin_backtest(
    prices_df: DataFrame,
    income_df: DataFrame,
    price_feed_df: DataFrame,
    reporting_lag_days: int = 90,
) -> DataFrame:
    """Rank companies into gross margin quintiles each month and track each portfolio's return.

    A margin becomes available ``reporting_lag_days`` after fiscal year end. Positions open at the
    previous month's close and keep that value if the stock does not trade during the month. Tied
    margins share the lower ``quintile``. Returns are split-adjusted and exclude dividends, and each
    index starts at 100.
    """
    publication_date = f"period_date + {reporting_lag_days:d}"
    margins_df = (
        filter_company_periods(income_df)
        .filter("revenue > 0 AND gross_profit IS NOT NULL")
        .select(
            "ticker", *aliased_columns(month_start=publication_date, pct=GROSS_MARGIN)
        )
    )
    holdings_df = asof_join(
        _compute_holding_returns(prices_df, price_feed_df),
        {"known": margins_df},
        "ticker",
        "month_start",
    )
    holdings_df = materialize(
        holdings_df.select("month_start", "factor", "known.pct"), "holdings"
    )
    # One row per month with any trading activity.
    trading_months_df = holdings_df.selectExpr(
        "add_months(month_start, -1) AS month_start"
    ).distinct()
    constituents_df = holdings_df.filter("pct IS NOT NULL").join(
        broadcast(trading_months_df), "month_start"
    )

    monthly_counts_df = constituents_df.groupBy("month_start").agg(
        *aliased_columns(members="count(*)")
    )
    portfolios_df = (
        constituents_df.groupBy("month_start", "pct")
        .agg(*aliased_columns(factors="sum(factor)"))
        .join(
            compute_value_ranks(constituents_df, ["month_start"], "pct"),
            ["month_start", "pct"],
        )
        .join(broadcast(monthly_counts_df), "month_start")
        .groupBy(
            "month_start",
            *aliased_columns(
                quintile=f"int(1 + {_NUM_PORTFOLIOS} * below div members)"
            ),
        )
        .agg(
            *aliased_columns(
                member_count="sum(ties)", mean_factor="sum(factors) / sum(ties)"
            )
        )
    )
    running_window = Window.partitionBy("quintile").orderBy("month_start")
    return portfolios_df.withColumn(
        "index_level", 100 * product("mean_factor").over(running_window)
    )


def _compute_holding_returns(
    prices_df: DataFrame, price_feed_df: DataFrame
) -> DataFrame:
    """Return each ticker's growth ``factor`` for the month following each of its monthly closes."""
    closes_df = (
        filter_positive_closes(prices_df)
        .groupBy("ticker", *aliased_columns(month="trunc(date, 'month')"))
        .agg(*aliased_columns(date="max(date)", close="double(max_by(close, date))"))
    )
    # Assign each split to the first monthly close on or after the split date.
    descending_window = "PARTITION BY ticker ORDER BY date DESC"
    monthly_df = (
        union_all([closes_df, find_split_days(price_feed_df)])
        .selectExpr(
            "ticker",
            "close",
            "split_ratio",
            f"min(month) OVER ({descending_window}) AS month",
        )
        .filter("month IS NOT NULL")
        .groupBy("ticker", "month")
        .agg(F.max("close").alias("close"), product("split_ratio").alias("splits"))
    )
    next_row_expr = (
        "lead(struct(month, close, splits)) OVER (PARTITION BY ticker ORDER BY month)"
    )
    growth_factor = "next.close / close * coalesce(next.splits, 1D)"
    return monthly_df.selectExpr("*", f"{next_row_expr} AS next").selectExpr(
        "ticker",
        "add_months(month, 1) AS month_start",
        f"IF(next.month = month_start, {growth_factor}, 1D) AS factor",
    )
