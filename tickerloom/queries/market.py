"""Market queries over the stored share prices and their daily returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerloom.plans import backtest, prices, returns
from tickerloom.queries import duckdb_terms as duck
from tickerloom.schema import BALANCE, COMPANIES, INCOME, PRICE_FEED, PRICES
from tickerloom.sources.tables import read_table, read_tables

_CLOSES = "closes AS (FROM stock_prices WHERE ticker IS NOT NULL AND close > 0)"


def year_end_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's last close of every year and its year-on-year change."""
    return prices.year_end_close(read_table(spark, data_dir, PRICES))


YEAR_END_CLOSE_SQL = f"""
WITH ends AS (
    SELECT ticker, year(date)::INT AS calendar_year, date AS close_date, close AS year_end_close
    FROM stock_prices WHERE ticker IS NOT NULL AND close IS NOT NULL
    QUALIFY date = max(date) OVER (PARTITION BY ticker, year(date)))
SELECT e.*, p.year_end_close AS prior_close,
    {duck.growth("e.year_end_close", "p.year_end_close")} AS return_pct
FROM ends e LEFT JOIN ends p ON p.ticker = e.ticker AND p.calendar_year = e.calendar_year - 1"""


def monthly_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily OHLCV bars into monthly bars."""
    return prices.monthly_price_bars(read_table(spark, data_dir, PRICES))


MONTHLY_PRICE_BARS_SQL = f"""
SELECT ticker, date_trunc('month', date)::DATE AS month_start, count(*) AS trading_days,
    arg_min(open, date) AS open, max(high) AS high, min(low) AS low, arg_max(close, date) AS close,
    sum(volume)::DECIMAL(38,0) AS volume,
    {duck.ratio("sum(close * traded)", "sum(traded)")}::DECIMAL(10,2) AS weighted_close
FROM (
    SELECT *, CASE WHEN close IS NOT NULL AND volume > 0 THEN volume::DECIMAL(20,0) END AS traded
    FROM stock_prices)
WHERE ticker IS NOT NULL GROUP BY ALL"""


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50-day and 200-day moving averages of the close and flag crossovers."""
    return prices.moving_averages(read_table(spark, data_dir, PRICES))


MOVING_AVERAGES_SQL = f"""
WITH {_CLOSES},
sums AS (
    SELECT *, CASE count(*) OVER short WHEN 50 THEN sum(close) OVER short END AS sum_50,
        CASE count(*) OVER long WHEN 200 THEN sum(close) OVER long END AS sum_200,
        4 * sum_50 > sum_200 AS above
    FROM closes
    WINDOW short AS (PARTITION BY ticker ORDER BY date ROWS 49 PRECEDING),
        long AS (PARTITION BY ticker ORDER BY date ROWS 199 PRECEDING))
SELECT ticker, date, close, sum_50::DOUBLE / 50 AS ma_50, sum_200::DOUBLE / 200 AS ma_200,
    CASE WHEN above AND NOT lag(above) OVER days THEN 'up'
        WHEN NOT above AND lag(above) OVER days THEN 'down' END AS crossing
FROM sums WINDOW days AS (PARTITION BY ticker ORDER BY date)"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's maximum peak-to-trough drawdown and its recovery date."""
    return prices.max_drawdown(read_table(spark, data_dir, PRICES))


MAX_DRAWDOWN_SQL = f"""
WITH {_CLOSES},
troughs AS (
    SELECT *, {duck.percent("peak - close", "peak")} AS drawdown_pct
    FROM (SELECT *, max(close) OVER (PARTITION BY ticker ORDER BY date) AS peak FROM closes)
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY drawdown_pct DESC, date) = 1)
SELECT ticker, drawdown_pct,
    (SELECT min(date) FROM closes c WHERE c.ticker = t.ticker AND c.close = t.peak) AS peak_date,
    peak AS peak_close, date AS trough_date, close AS trough_close,
    (SELECT min(date) FROM closes c
     WHERE c.ticker = t.ticker AND c.date > t.date AND c.close >= t.peak) AS recovery_date
FROM troughs t"""


def prices_with_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each close to the latest annual revenue, margin and leverage as of that date."""
    return prices.prices_with_fundamentals(
        *read_tables(spark, data_dir, PRICES, INCOME, BALANCE)
    )


PRICES_WITH_FUNDAMENTALS_SQL = f"""
SELECT p.ticker, date, close, i.period_date AS income_date, revenue,
    {duck.NET_MARGIN} AS net_margin_pct,
    b.period_date AS balance_date, {duck.DEBT_TO_EQUITY} AS debt_to_equity
FROM stock_prices p
ASOF LEFT JOIN (FROM income_statements WHERE {duck.IS_ANNUAL}) i
    ON i.ticker = p.ticker AND p.date >= i.period_date
ASOF LEFT JOIN (FROM balance_sheets WHERE {duck.IS_ANNUAL}) b
    ON b.ticker = p.ticker AND p.date >= b.period_date
WHERE p.ticker IS NOT NULL"""


def fiscal_year_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each company's revenue growth to its share price change over the same fiscal year."""
    return prices.fiscal_year_price_change(
        *read_tables(spark, data_dir, INCOME, PRICES)
    )


FISCAL_YEAR_PRICE_CHANGE_SQL = f"""
WITH {_CLOSES},
years AS (
    SELECT ticker, period_date, lag(period_date) OVER series AS prev_date,
        {duck.growth("revenue", "lag(revenue) OVER series")} AS revenue_growth_pct
    FROM income_statements WHERE {duck.IS_ANNUAL}
    WINDOW series AS (PARTITION BY ticker ORDER BY period_date))
SELECT y.*, count(close) AS trading_days,
    {duck.ratio("sum(close)", "count(close)")}::DECIMAL(10,2) AS avg_close,
    {duck.growth("arg_max(close, date)", "arg_min(close, date)")} AS price_change_pct
FROM years y
LEFT JOIN closes c ON c.ticker = y.ticker AND date > prev_date AND date <= period_date
WHERE prev_date IS NOT NULL GROUP BY ALL"""


def return_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annualized volatility and the best and worst daily returns per company and year."""
    return returns.return_volatility(read_table(spark, data_dir, PRICES))


RETURN_VOLATILITY_SQL = f"""
WITH {duck.RETURNS_CTE}
SELECT ticker, year(date)::INT AS calendar_year, count(*) AS return_days,
    max(daily_return) AS best_return, min(daily_return) AS worst_return,
    stddev_samp(daily_return) * sqrt(252) AS volatility
FROM returns GROUP BY ALL"""


def weighted_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially weighted (EWMA) volatility per company and day."""
    return returns.weighted_volatility(read_table(spark, data_dir, PRICES))


WEIGHTED_VOLATILITY_SQL = f"""
WITH {duck.RETURNS_CTE}
SELECT ticker, date, daily_return, sqrt(252 * list_reduce(
    list(daily_return * daily_return) OVER (PARTITION BY ticker ORDER BY date),
    lambda variance, square: 0.94 * variance + 0.06 * square)) AS volatility
FROM returns"""


def business_model_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an equal-weighted daily share price index for each business model."""
    return returns.business_model_index(
        *read_tables(spark, data_dir, PRICES, COMPANIES)
    )


BUSINESS_MODEL_INDEX_SQL = f"""
WITH {duck.RETURNS_CTE}
SELECT business_model, date, count(*) AS member_count, 1 + avg(daily_return) AS daily_factor,
    100 * product(daily_factor) OVER (PARTITION BY business_model ORDER BY date) AS index_level
FROM returns JOIN companies USING (ticker) GROUP BY business_model, date"""


def sector_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's beta and correlation against the rest of the sector."""
    return returns.sector_beta(read_table(spark, data_dir, PRICES))


SECTOR_BETA_SQL = f"""
WITH {duck.RETURNS_CTE},
pairs AS (
    SELECT ticker, daily_return AS own, avg(daily_return) OVER (
        PARTITION BY date ORDER BY ticker
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS sector
    FROM returns)
SELECT ticker, count(*) AS pair_count,
    CASE WHEN min(sector) < max(sector) THEN covar_pop(own, sector) / var_pop(sector) END AS beta,
    CASE WHEN min(sector) < max(sector) AND min(own) < max(own)
        THEN corr(own, sector) END AS correlation
FROM pairs WHERE sector IS NOT NULL GROUP BY ticker HAVING pair_count >= 30"""


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of daily returns across all companies, per year."""
    return returns.approx_return_quantiles(read_table(spark, data_dir, PRICES))


def margin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest gross margin quintile portfolios, rebalanced monthly using point-in-time data."""
    return backtest.margin_backtest(
        *read_tables(spark, data_dir, PRICES, INCOME, PRICE_FEED)
    )


MARGIN_BACKTEST_SQL = f"""
WITH {duck.LATEST_BARS_CTE}, {_CLOSES},
monthly AS (
    SELECT ticker, date_trunc('month', date)::DATE AS month_start, max(date) AS date,
        arg_max(close, date)::DOUBLE AS close
    FROM closes GROUP BY ticker, month_start),
members AS (
    SELECT m.ticker, (m.month_start + INTERVAL 1 MONTH)::DATE AS held_in, m.date, m.close,
        {duck.GROSS_MARGIN} AS margin
    FROM monthly m JOIN income_statements USING (ticker)
    WHERE period_type = 'annual' AND revenue > 0 AND gross_profit IS NOT NULL
        AND period_date + 90 <= held_in AND held_in IN (SELECT month_start FROM monthly)
    QUALIFY period_date = max(period_date) OVER (PARTITION BY ticker, m.month_start)),
ranked AS (
    SELECT held_in AS month_start,
        (1 + 5 * (rank() OVER (PARTITION BY held_in ORDER BY margin) - 1)
            // count(*) OVER (PARTITION BY held_in))::INT AS quintile,
        coalesce(n.close / m.close * (
            SELECT coalesce(product(stock_splits), 1) FROM splits s
            WHERE s.ticker = m.ticker AND s.date > m.date AND s.date <= n.date), 1) AS factor
    FROM members m LEFT JOIN monthly n ON n.ticker = m.ticker AND n.month_start = held_in)
SELECT month_start, quintile, count(*) AS member_count, avg(factor) AS mean_factor,
    100 * product(avg(factor)) OVER (PARTITION BY quintile ORDER BY month_start) AS index_level
FROM ranked GROUP BY month_start, quintile"""
