"""Queries that collect vendor feeds into staged files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs.collect import collect
from tickerloom.jobs.staging_area import StagingArea
from tickerloom.plans import feeds
from tickerloom.queries import duckdb_terms as duck
from tickerloom.schema import (
    BALANCE,
    CASH_FLOWS,
    COMPANIES,
    INCOME,
    PRICE_FEED,
    PRICES,
    STATEMENT_FEED,
    LoadedTable,
)
from tickerloom.session import new_scratch_path
from tickerloom.sources.tables import read_feed, read_table


def collect_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all four datasets from all runs into one folder and list the staged files."""
    staging = _create_staging_area(spark)
    collect(
        staging,
        read_table(spark, data_dir, COMPANIES),
        price_feed=read_feed(spark, data_dir, PRICE_FEED),
        statement_feed=read_feed(spark, data_dir, STATEMENT_FEED),
        folder_per_run=False,
    )
    return staging.listing().selectExpr(
        "file_name", "run_date", "fetch_id", "data_rows", "first_date", "last_date"
    )


COLLECT_ALL_SQL = f"""
WITH {duck.BARS_CTE}, {duck.FIGURES_CTE},
data_rows AS (
    SELECT ticker, 'stock_prices' AS dataset, run_date, fetch_id, date
    FROM bars WHERE {duck.IN_RANGE}
    UNION ALL
    SELECT DISTINCT ticker, kind || '_' || period_type, run_date, fetch_id, period_date FROM cells
    WHERE kind IN ('income', 'balance', 'cashflow') AND period_type IN ('annual', 'quarterly'))
SELECT ticker || '_' || dataset || '.csv' AS file_name, run_date, fetch_id, count(*) AS data_rows,
    min(date) AS first_date, max(date) AS last_date
FROM data_rows WHERE {duck.IS_TRACKED} GROUP BY file_name, run_date, fetch_id
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY run_date DESC, fetch_id DESC) = 1"""


def collect_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each run's daily bars as one CSV file per ticker and return the staged rows."""
    staging = _create_staging_area(spark)
    collect(
        staging,
        read_table(spark, data_dir, COMPANIES),
        price_feed=read_feed(spark, data_dir, PRICE_FEED),
        tables=[PRICES],
    )
    return staging.price_rows()


COLLECT_PRICES_SQL = f"""
WITH {duck.BARS_CTE}
SELECT run_date, ticker, date, open, high, low, close, volume
FROM bars WHERE {duck.IS_TRACKED} AND {duck.IN_RANGE}
QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY run_date, ticker)"""


def _create_staging_area(spark: SparkSession) -> StagingArea:
    return StagingArea(spark, new_scratch_path(spark, "staging"))


def _collect_statements(
    spark: SparkSession, data_dir: str, table: LoadedTable
) -> DataFrame:
    staging = _create_staging_area(spark)
    collect(
        staging,
        read_table(spark, data_dir, COMPANIES),
        statement_feed=read_feed(spark, data_dir, STATEMENT_FEED),
        tables=[table],
    )
    return staging.statement_rows(table)


def _collected_statements_sql(table: LoadedTable) -> str:
    measure_exprs = ", ".join(
        f"max({duck.nan_to_null('amount')}) FILTER (WHERE label = '{label}') AS {measure}"
        for measure, label in table.labels.items()
    )
    return f"""
WITH {duck.FIGURES_CTE}
SELECT run_date, ticker, period_type, period_date,
    count(label) FILTER (WHERE NOT isnan(amount)) AS filled_items, {measure_exprs}
FROM (
    FROM figures
    WHERE kind = '{table.kind}' AND period_type IN ('annual', 'quarterly') AND {duck.IS_TRACKED}
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY run_date, ticker, period_type))
GROUP BY ALL"""


def collect_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each run's income statements and return the staged rows, one per period."""
    return _collect_statements(spark, data_dir, INCOME)


COLLECT_INCOME_SQL = _collected_statements_sql(INCOME)


def collect_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each run's balance sheets and return the staged rows, one per period."""
    return _collect_statements(spark, data_dir, BALANCE)


COLLECT_BALANCE_SQL = _collected_statements_sql(BALANCE)


def collect_cashflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each run's cash-flow statements and return the staged rows, one per period."""
    return _collect_statements(spark, data_dir, CASH_FLOWS)


COLLECT_CASHFLOW_SQL = _collected_statements_sql(CASH_FLOWS)


def transpose_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transpose each company's latest statements to one row per period with all line items."""
    return feeds.transpose_statements(read_table(spark, data_dir, STATEMENT_FEED))


TRANSPOSE_STATEMENTS_SQL = f"""
WITH {duck.FIGURES_CTE},
periods AS (
    SELECT ticker, kind, period_type, period_date,
        coalesce(list(struct_pack(label, amount := money) ORDER BY label)
            FILTER (WHERE label IS NOT NULL AND money IS NOT NULL), []) AS line_items
    FROM (
        FROM figures QUALIFY 1 = rank() OVER (
            PARTITION BY ticker, kind, period_type ORDER BY run_date DESC, fetch_id DESC))
    GROUP BY ALL)
SELECT * EXCLUDE (line_items), len(line_items)::INT AS item_count, line_items FROM periods"""


def dedupe_first_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the price feed, keeping the first bar received for each ticker and date."""
    return feeds.dedupe_first_wins(read_table(spark, data_dir, PRICE_FEED))


DEDUPE_FIRST_WINS_SQL = f"""
WITH {duck.BARS_CTE}
SELECT ticker, date, bar_id, open, high, low, close, volume, count(*) OVER same_day AS offers
FROM bars WINDOW same_day AS (PARTITION BY ticker, date)
QUALIFY bar_id = min(bar_id) OVER same_day"""
