"""Queries that backfill the streaming jobs from the complete feeds in a data directory.

Each feed is replayed in several batches. The job stops after each batch and restarts from
its checkpoint for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs.load_results import added_rows
from tickerloom.queries import duckdb_terms as duck
from tickerloom.schema import (
    COMPANIES,
    LOADED_TABLES,
    PRICE_COLUMNS,
    PRICE_FEED,
    PRICES,
    STAGED_FILES,
    STATEMENT_FEED,
    Table,
)
from tickerloom.session import new_scratch_path
from tickerloom.sources.tables import create_scratch_store
from tickerloom.streaming import prices, progress, staged, statements
from tickerloom.streaming.backfill import FeedReplay, backfill, build_feed_replay


def _create_recording(spark: SparkSession, data_dir: str, table: Table) -> FeedReplay:
    return build_feed_replay(spark, data_dir, table, new_scratch_path(spark, "landing"))


def stream_staged_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged runs as they arrive and return the inserted rows."""
    store = create_scratch_store(spark, data_dir, COMPANIES, *LOADED_TABLES)
    replay = _create_recording(spark, data_dir, STAGED_FILES)
    backfill([replay], lambda: staged.start_staged_load(store, replay.landing_dir))
    return added_rows(store)


STREAM_STAGED_LOAD_SQL = f"""
WITH {duck.strict_load_cte()}
SELECT table_name, run_date, ticker, row_date, nullif(period_type, '') AS period_type,
    {duck.number("headline")} AS amount
FROM (SELECT *, {duck.HEADLINE_CELL} AS headline FROM added)"""


def stream_price_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest bars from the landing directory into the price table and return the inserted rows."""
    store = create_scratch_store(spark, data_dir, COMPANIES, PRICES)
    replay = _create_recording(spark, data_dir, PRICE_FEED)
    backfill([replay], lambda: prices.start_price_ingest(store, replay.landing_dir))
    return prices.read_ingested_bars(store)


STREAM_PRICE_INGEST_SQL = f"""
WITH {duck.BARS_CTE}
SELECT ticker, date, bar_id, {", ".join(f"{duck.to_price(c)} AS {c}" for c in PRICE_COLUMNS)}, volume
FROM bars ANTI JOIN stock_prices USING (ticker, date)
WHERE {duck.IS_TRACKED} AND {duck.IN_RANGE}
    AND {" AND ".join(f"({c} IS NULL OR {duck.to_price(c)} IS NOT NULL)" for c in PRICE_COLUMNS)}
QUALIFY bar_id = min(bar_id) OVER (PARTITION BY ticker, date)"""


def stream_yearly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update yearly price statistics from the feed, using the latest revision of each close."""
    store = create_scratch_store(spark, data_dir)
    replay = _create_recording(spark, data_dir, PRICE_FEED)
    backfill([replay], lambda: prices.start_yearly_prices(store, replay.landing_dir))
    return prices.yearly_prices(store)


STREAM_YEARLY_PRICES_SQL = f"""
WITH {duck.BARS_CTE},
closes AS (
    SELECT ticker, date, {duck.to_price("close")} AS cents FROM bars WHERE cents IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY ticker, date ORDER BY run_date DESC, fetch_id DESC, bar_id DESC))
SELECT ticker, date_trunc('year', date)::DATE AS year, count(*) AS trading_days,
    {duck.ratio("sum(cents)", "count(*)")}::DECIMAL(10,2) AS avg_annual_price,
    min(cents) AS min_price, max(cents) AS max_price
FROM closes GROUP BY ALL"""


def stream_latest_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each company's revenue and margin KPI card as statement lines arrive."""
    store = create_scratch_store(spark, data_dir)
    replay = _create_recording(spark, data_dir, STATEMENT_FEED)
    backfill([replay], lambda: statements.start_latest_kpi(store, replay.landing_dir))
    return statements.read_kpi_cards(store)


STREAM_LATEST_KPI_SQL = f"""
WITH {duck.FIGURES_CTE},
candidates AS (
    SELECT ticker, period_date, run_date, fetch_id,
        max(money) FILTER (WHERE measure = 'revenue') AS revenue,
        max(money) FILTER (WHERE measure = 'net_income') AS net_income
    FROM figures WHERE period_type = 'annual' GROUP BY ALL)
SELECT * EXCLUDE (run_date), {duck.NET_MARGIN} AS net_margin_pct
FROM candidates WHERE revenue IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY ticker ORDER BY period_date DESC, run_date DESC, fetch_id DESC)"""


def stream_restatement_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever an incoming figure differs from its previous value."""
    store = create_scratch_store(spark, data_dir)
    replay = _create_recording(spark, data_dir, STATEMENT_FEED)
    backfill(
        [replay], lambda: statements.start_restatement_alerts(store, replay.landing_dir)
    )
    return store[statements.RESTATEMENT_ALERTS].read()


STREAM_RESTATEMENT_ALERTS_SQL = f"""
WITH {duck.FIGURES_CTE}
SELECT line_id, cell_no, ticker, period_type, period_date, measure,
    lag(money) OVER (
        PARTITION BY ticker, period_type, period_date, measure ORDER BY line_id, cell_no
    ) AS old_amount,
    money AS new_amount
FROM cells WHERE measure IS NOT NULL AND money IS NOT NULL QUALIFY old_amount <> new_amount"""


def stream_run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the price and statement feeds and report each run's coverage of tracked tickers."""
    store = create_scratch_store(spark, data_dir, COMPANIES)
    price_replay = _create_recording(spark, data_dir, PRICE_FEED)
    statement_replay = _create_recording(spark, data_dir, STATEMENT_FEED)
    backfill(
        [price_replay, statement_replay],
        lambda: progress.start_run_progress(
            store, price_replay.landing_dir, statement_replay.landing_dir
        ),
    )
    return progress.read_run_progress(store)


STREAM_RUN_PROGRESS_SQL = f"""
WITH landed AS (
    SELECT run_date, 'stock_prices' AS dataset, bar_id AS row_id, fetch_id, ticker FROM price_feed
    UNION ALL
    SELECT run_date, kind || '_' || period_type, line_id, fetch_id, ticker FROM statement_feed),
counts AS (
    SELECT run_date, dataset, count(DISTINCT row_id) AS row_count,
        count(DISTINCT fetch_id) AS response_count,
        count(DISTINCT ticker) FILTER (WHERE name IS NOT NULL) AS tracked_tickers,
        count(DISTINCT ticker) FILTER (WHERE name IS NULL) AS other_tickers
    FROM landed LEFT JOIN companies USING (ticker) GROUP BY ALL)
SELECT *, {duck.percent("tracked_tickers", "SELECT count(*) FROM companies")} AS coverage_pct
FROM counts"""
