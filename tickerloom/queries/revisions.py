"""Queries that detect and apply restatements, price revisions, stock splits and dividends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs import restate
from tickerloom.plans import corporate_actions, revisions
from tickerloom.queries import duckdb_terms as duck
from tickerloom.schema import (
    COMPANIES,
    INCOME,
    PRICE_FEED,
    PRICES,
    STATEMENT_FEED,
    STATEMENT_TABLES,
)
from tickerloom.sources.tables import (
    read_tables_as_dict,
    read_statement_feed,
    read_tables,
    create_scratch_store,
)


def ignored_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored amounts that differ from the vendor's latest figures."""
    feed = read_statement_feed(spark, data_dir)
    return revisions.ignored_restatements(
        feed, read_tables_as_dict(spark, data_dir, STATEMENT_TABLES)
    )


_STORED_AMOUNTS = "\nUNION ALL\n".join(
    f"SELECT ticker, period_type, period_date, '{measure}' AS measure, {measure} AS stored_amount "
    f"FROM {table.name}"
    for table in STATEMENT_TABLES
    for measure in table.money_columns
)

IGNORED_RESTATEMENTS_SQL = f"""
WITH {duck.FIGURES_CTE}
SELECT s.*, money AS vendor_amount, (money - stored_amount)::DECIMAL(38,2) AS difference, run_date
FROM ({_STORED_AMOUNTS}) s JOIN newest_figures USING (ticker, period_type, period_date, measure)
WHERE stored_amount IS NULL OR stored_amount <> money"""


def upsert_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the vendor's latest income figures and return the table with each row's outcome."""
    store = create_scratch_store(spark, data_dir, COMPANIES, INCOME)
    return restate.upsert_restatements(store, read_statement_feed(spark, data_dir))


_MEASURES = INCOME.money_columns

UPSERT_RESTATEMENTS_SQL = f"""
WITH {duck.FIGURES_CTE},
vendor AS (
    SELECT ticker, period_date, period_type,
        {", ".join(f"max(money) FILTER (WHERE measure = '{m}') AS {m}" for m in _MEASURES)}
    FROM newest_figures
    WHERE table_name = 'income_statements' AND period_type IN ('annual', 'quarterly')
        AND {duck.IS_TRACKED}
    GROUP BY ALL)
SELECT ticker, period_date, period_type,
    {", ".join(f"coalesce(v.{m}, s.{m}) AS {m}" for m in _MEASURES)},
    CASE WHEN id IS NULL THEN 'inserted'
        WHEN {" AND ".join(f"(v.{m} IS NULL OR v.{m} = s.{m})" for m in _MEASURES)} THEN 'unchanged'
        ELSE 'updated' END AS outcome
FROM income_statements s FULL JOIN vendor v USING (ticker, period_date, period_type)"""


def figure_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each reported figure with its validity dates (SCD Type 2)."""
    return revisions.figure_history(read_statement_feed(spark, data_dir))


FIGURE_HISTORY_SQL = f"""
WITH {duck.FIGURES_CTE},
observations AS (
    SELECT ticker, period_type, period_date, measure, run_date, arg_max(money, fetch_id) AS amount
    FROM figures WHERE measure IS NOT NULL AND money IS NOT NULL GROUP BY ALL),
changes AS (
    FROM observations QUALIFY amount IS DISTINCT FROM lag(amount) OVER (
        PARTITION BY ticker, period_type, period_date, measure ORDER BY run_date))
SELECT ticker, period_type, period_date, measure, (row_number() OVER runs)::INT AS version_no,
    amount, run_date AS valid_from, lead(run_date) OVER runs AS valid_to
FROM changes
WINDOW runs AS (PARTITION BY ticker, period_type, period_date, measure ORDER BY run_date)"""


def incremental_growth_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the growth report, merge in the feed's new periods, and return the changed rows."""
    store = create_scratch_store(spark, data_dir, COMPANIES, INCOME)
    restate.build_growth_report(store)
    return restate.refresh_growth_report(store, read_statement_feed(spark, data_dir))


INCREMENTAL_GROWTH_REFRESH_SQL = f"""
WITH {duck.FIGURES_CTE},
report AS (
    SELECT ticker, period_date, revenue,
        lag(revenue) OVER (PARTITION BY ticker ORDER BY period_date) AS old_previous
    FROM income_statements WHERE {duck.IS_ANNUAL}),
new_periods AS (
    SELECT ticker, period_date, max(money) FILTER (WHERE measure = 'revenue') AS revenue,
        'inserted' AS change_type
    FROM (
        FROM figures WHERE kind = 'income' AND period_type = 'annual' AND {duck.IS_TRACKED}
        QUALIFY rank() OVER (PARTITION BY ticker, period_date ORDER BY run_date, fetch_id) = 1)
    ANTI JOIN report USING (ticker, period_date) GROUP BY ticker, period_date)
SELECT ticker, period_date, revenue, prev_revenue,
    {duck.growth("revenue", "prev_revenue")} AS yoy_growth_pct,
    coalesce(change_type, 'updated') AS change_type
FROM (
    SELECT *, lag(revenue) OVER (PARTITION BY ticker ORDER BY period_date) AS prev_revenue
    FROM (FROM report UNION ALL BY NAME FROM new_periods))
WHERE change_type IS NOT NULL OR prev_revenue IS DISTINCT FROM old_previous"""


def impairment_adjusted_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify annual losses by whether non-cash impairment charges explain them."""
    tables = read_tables(spark, data_dir, INCOME, STATEMENT_FEED)
    return revisions.impairment_adjusted_income(*tables)


IMPAIRMENT_ADJUSTED_INCOME_SQL = f"""
WITH {duck.FIGURES_CTE}
SELECT ticker, period_date, net_income, money AS impairment,
    (net_income + money)::DECIMAL(38,2) AS adjusted_net_income,
    CASE WHEN adjusted_net_income >= 0 THEN 'write_down'
        WHEN adjusted_net_income < 0 THEN 'operations' ELSE 'unknown' END AS cause
FROM income_statements
LEFT JOIN (FROM newest_figures WHERE kind = 'cashflow' AND label = 'Asset Impairment Charge')
    USING (ticker, period_date, period_type)
WHERE {duck.IS_ANNUAL} AND net_income < 0"""


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closing prices the vendor revised between responses, with the stored close."""
    return revisions.price_revisions(*read_tables(spark, data_dir, PRICE_FEED, PRICES))


PRICE_REVISIONS_SQL = f"""
WITH {duck.BARS_CTE},
days AS (
    SELECT ticker, date, count(*) AS bar_count, count(DISTINCT cents) AS distinct_closes,
        first(cents ORDER BY run_date, fetch_id, bar_id) AS first_close,
        last(cents ORDER BY run_date, fetch_id, bar_id) AS last_close
    FROM (SELECT *, {duck.to_price("close")} AS cents FROM bars) WHERE cents IS NOT NULL GROUP BY ALL)
SELECT days.*, close AS stored_close
FROM days LEFT JOIN stock_prices USING (ticker, date) WHERE distinct_closes > 1"""


def split_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored closing prices adjusted for subsequent stock splits."""
    tables = read_tables(spark, data_dir, PRICES, PRICE_FEED)
    return corporate_actions.split_adjusted_prices(*tables)


SPLIT_ADJUSTED_PRICES_SQL = f"""
WITH {duck.LATEST_BARS_CTE}
SELECT p.ticker, p.date, p.close, coalesce(product(stock_splits), 1) AS split_factor,
    p.close::DOUBLE / split_factor AS adjusted_close
FROM stock_prices p LEFT JOIN splits s ON s.ticker = p.ticker AND s.date > p.date
WHERE p.ticker IS NOT NULL GROUP BY p.ticker, p.date, p.close"""


def total_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's annual total return, split-adjusted with dividends reinvested."""
    return corporate_actions.total_returns(
        *read_tables(spark, data_dir, PRICES, PRICE_FEED)
    )


TOTAL_RETURNS_SQL = f"""
WITH {duck.LATEST_BARS_CTE},
closes AS (FROM stock_prices WHERE ticker IS NOT NULL AND close > 0),
ends AS (
    SELECT c.ticker, max(c.date) AS date, arg_max(c.close, c.date) AS close,
        count(b.date) / count(*) AS feed_coverage
    FROM closes c LEFT JOIN last_bars b ON b.ticker = c.ticker AND b.date = c.date
    GROUP BY c.ticker, year(c.date)),
priced_bars AS (
    SELECT b.*, if(isfinite(b.close) AND b.close > 0, b.close, c.close / (
        SELECT coalesce(product(s.stock_splits), 1) FROM splits s
        WHERE s.ticker = b.ticker AND s.date > c.date AND s.date <= greatest(b.date, b.run_date)
    )) AS price
    FROM last_bars b ASOF LEFT JOIN closes c ON c.ticker = b.ticker AND c.date <= b.date),
years AS (
    SELECT e.ticker, p.date AS prior_date, e.date AS close_date, e.feed_coverage,
        if(count(b.date) > 0, max(e.close / p.close), NULL) AS multiple,
        product(if(isfinite(stock_splits) AND stock_splits > 0, stock_splits, 1)) AS splits,
        product(if(isfinite(dividends) AND dividends > 0, 1 + dividends / price, 1)) AS reinvested
    FROM ends e
    JOIN ends p ON p.ticker = e.ticker AND year(p.date) = year(e.date) - 1
    LEFT JOIN priced_bars b ON b.ticker = e.ticker AND b.date > p.date AND b.date <= e.date
    GROUP BY ALL)
SELECT ticker, year(close_date)::INT AS calendar_year, prior_date, close_date,
    multiple * splits - 1 AS price_return, multiple * splits * reinvested - 1 AS total_return,
    feed_coverage
FROM years"""
