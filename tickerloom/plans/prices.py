"""Analyses of stored daily prices, on their own and combined with the annual statements.

Only rows with a non-null ticker are used. These are unique per ticker and date, so the size of
every window partition is bounded by the date range. Closing prices are not split-adjusted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickerloom.functions.numbers import growth_percent, mean_price, as_wide_decimal
from tickerloom.functions.sql import aliased_columns
from tickerloom.operators.asof import asof_join
from tickerloom.operators.keyed import union_all
from tickerloom.plans.reports import DEBT_TO_EQUITY, NET_MARGIN, filter_company_periods
from tickerloom.schema import PRICE

DAILY_WINDOW = "PARTITION BY ticker ORDER BY date"
CUMULATIVE_WINDOW = f"{DAILY_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

# Integer cents keep per-row arithmetic exact without the cost of wide decimals.
_CLOSE_CENTS = "bigint(close * 100) AS cents"


def filter_positive_closes(prices: DataFrame) -> DataFrame:
    """Select positive closes with a non-null ticker, for computing averages and returns."""
    valid_prices = prices.filter("ticker IS NOT NULL AND close > 0")
    return valid_prices.selectExpr("ticker", "date", "close")


def year_end_close(prices: DataFrame) -> DataFrame:
    """Return each year's last close and its change from the immediately preceding year's."""
    prior_year_window = "PARTITION BY ticker ORDER BY calendar_year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    return (
        prices.filter("ticker IS NOT NULL AND close IS NOT NULL")
        .groupBy("ticker", *aliased_columns(calendar_year="year(date)"))
        .agg(
            *aliased_columns(
                close_date="max(date)", year_end_close="max_by(close, date)"
            )
        )
        .selectExpr(
            "*", f"max(year_end_close) OVER ({prior_year_window}) AS prior_close"
        )
        .selectExpr(
            "*", f"{growth_percent('year_end_close', 'prior_close')} AS return_pct"
        )
    )


def monthly_price_bars(prices: DataFrame) -> DataFrame:
    """Aggregate daily bars into monthly OHLCV bars with a volume-weighted close."""
    traded_filter = "FILTER (WHERE close IS NOT NULL AND volume > 0)"
    return (
        prices.filter("ticker IS NOT NULL")
        .selectExpr("*", "CAST(volume AS decimal(19,0)) AS shares")
        .groupBy("ticker", *aliased_columns(month_start="trunc(date, 'month')"))
        .agg(
            *aliased_columns(
                trading_days="count(*)",
                open="min_by(open, date) FILTER (WHERE open IS NOT NULL)",
                high="max(high)",
                low="min(low)",
                close="max_by(close, date) FILTER (WHERE close IS NOT NULL)",
                volume="CAST(sum(shares) AS decimal(38,0))",
                weighted_close=mean_price(
                    f"sum(close * shares) {traded_filter}",
                    f"sum(shares) {traded_filter}",
                ),
            )
        )
    )


def moving_averages(prices: DataFrame, short: int = 50, long: int = 200) -> DataFrame:
    """Compute moving averages of the last ``short`` and ``long`` closes and flag crossovers.

    Each average uses the difference of two running totals, so its cost does not grow with the
    window size. Crossovers are detected exactly, using integer cents.
    """
    if not 0 < short < long:
        raise ValueError(
            "The short window must be positive and shorter than the long one."
        )

    def rolling_sum_expr(days: int) -> str:
        return f"IF(day_no >= {days}, total - lag(total, {days}, 0) OVER ({DAILY_WINDOW}), NULL)"

    return (
        filter_positive_closes(prices)
        .selectExpr("*", _CLOSE_CENTS)
        .selectExpr(
            "*",
            f"sum(cents) OVER ({CUMULATIVE_WINDOW}) AS total",
            f"row_number() OVER ({DAILY_WINDOW}) AS day_no",
        )
        .selectExpr(
            "*",
            f"{rolling_sum_expr(short)} AS short_total",
            f"{rolling_sum_expr(long)} AS long_total",
        )
        .selectExpr("*", f"short_total * {long} > long_total * {short} AS above")
        .selectExpr("*", f"lag(above) OVER ({DAILY_WINDOW}) AS was_above")
        .selectExpr(
            "ticker",
            "date",
            "close",
            f"short_total / {100 * short} AS ma_{short}",
            f"long_total / {100 * long} AS ma_{long}",
            "IF(above <> was_above, IF(above, 'up', 'down'), NULL) AS crossing",
        )
    )


def max_drawdown(prices: DataFrame) -> DataFrame:
    """Compute each company's maximum drawdown with its peak, trough and recovery dates."""
    # Drawdown in basis points, rounded half up using integer arithmetic.
    drawdown_bps = "((peak - cents) * 20000 + peak) div (2 * peak)"
    trough_sort_key = (
        f"struct({drawdown_bps} AS depth, -unix_date(date) AS age, date, cents, peak)"
    )
    return (
        filter_positive_closes(prices)
        .selectExpr("ticker", "date", _CLOSE_CENTS)
        .selectExpr("*", f"max(cents) OVER ({CUMULATIVE_WINDOW}) AS peak")
        .selectExpr("*", f"max({trough_sort_key}) OVER (PARTITION BY ticker) AS trough")
        .groupBy("ticker")
        .agg(
            *aliased_columns(
                drawdown_pct=as_wide_decimal("max(trough.depth) * 0.01"),
                peak_date="min(date) FILTER (WHERE cents = trough.peak)",
                peak_close=f"CAST(max(trough.peak) * 0.01 AS {PRICE})",
                trough_date="max(trough.date)",
                trough_close=f"CAST(max(trough.cents) * 0.01 AS {PRICE})",
                recovery_date="min(IF(date > trough.date AND cents >= trough.peak, date, NULL))",
            )
        )
    )


def prices_with_fundamentals(
    prices: DataFrame, income: DataFrame, balance: DataFrame
) -> DataFrame:
    """As-of join each daily close to the latest annual revenue, net margin and leverage."""
    statements = {
        "income": filter_company_periods(income).selectExpr(
            "ticker",
            "period_date AS date",
            "revenue",
            f"{NET_MARGIN} AS net_margin_pct",
        ),
        "balance": filter_company_periods(balance).selectExpr(
            "ticker", "period_date AS date", f"{DEBT_TO_EQUITY} AS debt_to_equity"
        ),
    }
    closes = prices.selectExpr("ticker", "date", "close")
    return asof_join(closes, statements, key="ticker", time="date").selectExpr(
        "ticker",
        "date",
        "close",
        "income.date AS income_date",
        "income.revenue",
        "income.net_margin_pct",
        "balance.date AS balance_date",
        "balance.debt_to_equity",
    )


def fiscal_year_price_change(income: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute revenue growth, average close and share price change for each fiscal year.

    Year ends and closes are unioned into one timeline per ticker, so all steps share one shuffle.
    """
    timeline = union_all(
        [
            filter_company_periods(income).selectExpr(
                "ticker", "period_date AS date", "period_date AS year_end", "revenue"
            ),
            filter_positive_closes(prices),
        ]
    )
    period_window = "PARTITION BY ticker ORDER BY period_date"
    non_null_close_filter = "FILTER (WHERE close IS NOT NULL)"
    return (
        timeline.selectExpr(
            "*", f"min(year_end) OVER ({DAILY_WINDOW} DESC) AS period_date"
        )
        .filter("period_date IS NOT NULL")
        .groupBy("ticker", "period_date")
        .agg(
            *aliased_columns(
                revenue="max(revenue)",
                trading_days="count(close)",
                total_close="sum(close)",
                first_close=f"min_by(close, date) {non_null_close_filter}",
                last_close=f"max_by(close, date) {non_null_close_filter}",
            )
        )
        .selectExpr(
            "*",
            f"lag(period_date) OVER ({period_window}) AS prev_date",
            f"lag(revenue) OVER ({period_window}) AS prev_revenue",
        )
        .filter("prev_date IS NOT NULL")
        .selectExpr(
            "ticker",
            "period_date",
            "prev_date",
            f"{growth_percent('revenue', 'prev_revenue')} AS revenue_growth_pct",
            "trading_days",
            f"{mean_price('total_close', 'trading_days')} AS avg_close",
            f"{growth_percent('last_close', 'first_close')} AS price_change_pct",
        )
    )
