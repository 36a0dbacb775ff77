"""Adjust for stock splits and dividends. The feed reports them, but stored closes are unadjusted.

Closes and corporate actions are each unique per ticker and date. They are unioned into one time
series per ticker, bounded in size by the calendar, so a running product can replace a range join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_first, count, desc, expr, product

from tickerloom.functions.numbers import is_finite
from tickerloom.functions.sql import aliased_columns
from tickerloom.operators.keyed import last_per_key, union_all
from tickerloom.plans import feeds
from tickerloom.plans.feeds import BAR_ORDER
from tickerloom.plans.prices import filter_positive_closes

_DAY_VALUE_COLUMNS = ("close", "run_date", "split_ratio", "dividend", "feed_close")
# Spark sizes tasks by shuffle bytes, but a daily row takes a few bytes there and hundreds in memory.
_DAYS_PER_TASK = 2**19


def find_split_days(price_feed_df: DataFrame) -> DataFrame:
    """Return the tickers and dates whose latest bar has a ``split_ratio``."""
    splits_df = _get_latest_bars(price_feed_df).filter("split_ratio IS NOT NULL")
    return splits_df.selectExpr("ticker", "date", "split_ratio")


def split_adjusted_prices(prices_df: DataFrame, price_feed_df: DataFrame) -> DataFrame:
    """Adjust each stored close by dividing it by the product of all later split ratios."""
    closes_df = prices_df.filter("ticker IS NOT NULL").selectExpr(
        "ticker", "date", "close"
    )
    timeline_df = union_all([closes_df, find_split_days(price_feed_df)])
    # Sort newest first. A close sorts before a same-day split because it already reflects it.
    later_splits_window = (
        Window.partitionBy("ticker")
        .orderBy(desc("date"), asc_nulls_first("split_ratio"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    split_factor = product(expr("coalesce(split_ratio, 1D)")).over(later_splits_window)
    return (
        timeline_df.withColumn("split_factor", split_factor)
        .filter("split_ratio IS NULL")
        .selectExpr(
            "ticker",
            "date",
            "close",
            "split_factor",
            "try_divide(double(close), split_factor) AS adjusted_close",
        )
    )


def total_returns(prices_df: DataFrame, price_feed_df: DataFrame) -> DataFrame:
    """Compute annual returns, as fractions, between the last closes of consecutive years.

    ``price_return`` is split-adjusted, and ``total_return`` also reinvests each dividend at that
    day's close. A year is included only if both it and the previous year have a positive close.

    Corporate actions come only from the feed. ``feed_coverage`` is the fraction of the year's stored
    closes that have a matching feed bar. If the feed has no bars for the year, both returns are null.
    """
    bars_df = _get_latest_bars(price_feed_df, dividend="dividends", feed_close="close")
    default_parallelism = prices_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        default_parallelism,
        1 + (prices_df.count() + price_feed_df.count()) // _DAYS_PER_TASK,
    )
    daily_df = (
        union_all(
            [filter_positive_closes(prices_df), bars_df.drop("fetch_id", "bar_id")]
        )
        .repartition(num_partitions, "ticker")
        .groupBy("ticker", "date")
        .agg(*aliased_columns(**{name: f"max({name})" for name in _DAY_VALUE_COLUMNS}))
    )
    ticker_window = Window.partitionBy("ticker")
    running_window = ticker_window.orderBy("date")
    splits_expr = (
        "collect_list(IF(split_ratio IS NULL, NULL, struct(date, split_ratio)))"
    )
    # The vendor adjusts both a bar's dividend and its close for all splits up to the run date. If
    # the bar has no close, fall back to the latest stored close, adjusted to the same basis.
    shares_at_run = """aggregate(
        filter(splits, split -> split.date <= greatest(date, run_date)).split_ratio,
        1D, (so_far, ratio) -> so_far * ratio)"""
    reinvestment_price = f"coalesce(feed_close, try_divide(last_held, {shares_at_run}))"
    dividend_factor = f"IF(dividend IS NULL, 1D, 1 + coalesce(try_divide(dividend, {reinvestment_price}), 0D))"

    def prior_year_sql(column: str) -> str:
        return f"lag({column}) OVER (PARTITION BY ticker ORDER BY calendar_year)"

    def annual_return_sql(column: str) -> str:
        return_expr = f"try_divide({column}, {prior_year_sql(column)}) - 1"
        return f"IF(bars_seen > {prior_year_sql('bars_seen')}, {return_expr}, NULL)"

    return (
        daily_df.withColumns(
            {
                "shares": product(expr("coalesce(split_ratio, 1D)")).over(
                    running_window
                ),
                "bars_seen": count("run_date").over(running_window),
                "splits": expr(splits_expr).over(ticker_window),
            }
        )
        .withColumn(
            "last_held", expr("last(close * shares, true)").over(running_window)
        )
        .withColumn("reinvested", product(expr(dividend_factor)).over(running_window))
        .filter("close IS NOT NULL")
        .groupBy("ticker", *aliased_columns(calendar_year="year(date)"))
        .agg(
            *aliased_columns(
                close_date="max(date)",
                held="max_by(close * shares, date)",
                wealth="max_by(close * shares * reinvested, date)",
                bars_seen="max(bars_seen)",
                feed_coverage="count(run_date) / count(*)",
            )
        )
        .selectExpr(
            "ticker",
            "calendar_year",
            f"{prior_year_sql('close_date')} AS prior_date",
            "close_date",
            f"{annual_return_sql('held')} AS price_return",
            f"{annual_return_sql('wealth')} AS total_return",
            "feed_coverage",
        )
        .filter("year(prior_date) = calendar_year - 1")
    )


def _get_latest_bars(price_feed_df: DataFrame, **extra_columns: str) -> DataFrame:
    """Return each day's latest bar, with ``split_ratio`` and extra columns null unless positive."""
    source_columns = {"split_ratio": "stock_splits", **extra_columns}
    cleaned_columns = aliased_columns(
        **{name: _positive_or_null(column) for name, column in source_columns.items()}
    )
    bars_df = feeds.parse_bars(price_feed_df).select(
        "ticker", "date", *BAR_ORDER, *cleaned_columns
    )
    return last_per_key(bars_df, ["ticker", "date"], BAR_ORDER)


def _positive_or_null(column: str) -> str:
    return f"IF({column} > 0 AND {is_finite(column)}, {column}, NULL)"
