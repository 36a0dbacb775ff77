"""Queries that initialize the store and load staged files into it."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs import compact, load, load_results, prepare, quarantine, withdraw
from tickerloom.jobs.refresh import refresh
from tickerloom.jobs.restart_drill import simulate_load_restart
from tickerloom.jobs.staging_area import StagingArea
from tickerloom.plans import staged
from tickerloom.queries import duckdb_terms as duck
from tickerloom.schema import (
    BALANCE,
    CASH_FLOWS,
    COMPANIES,
    FACT_TABLES,
    INCOME,
    LOADED_TABLES,
    METRIC_FILES,
    OPERATING_METRICS,
    PERIODIC_TABLES,
    PRICE_COLUMNS,
    PRICE_FEED,
    PRICES,
    STAGED_FILES,
    STATEMENT_FEED,
    STORED_TABLES,
    WATCHLIST,
    LoadedTable,
    Table,
)
from tickerloom.session import new_scratch_path
from tickerloom.sources.staging import StagingFolder
from tickerloom.sources.tables import (
    has_table,
    read_feed,
    read_staged_files,
    read_table,
    create_scratch_store,
)


def weekly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect, stage and load every feed run, then summarize the loaded tables."""
    store = create_scratch_store(spark, data_dir, COMPANIES, *LOADED_TABLES)
    refresh(
        store,
        StagingArea(spark, new_scratch_path(spark, "staging")),
        read_feed(spark, data_dir, PRICE_FEED),
        read_feed(spark, data_dir, STATEMENT_FEED),
        tickers=store[COMPANIES].read(),
    )
    return load_results.summarize_loaded_tables(store)


_UNFIT_PRICE = " OR ".join(
    f"({c} IS NOT NULL AND {duck.to_price(c)} IS NULL)" for c in PRICE_COLUMNS
)

WEEKLY_REFRESH_SQL = f"""
WITH {duck.BARS_CTE}, {duck.FIGURES_CTE}, {duck.STORED_CTE},
used_bars AS (
    FROM bars WHERE {duck.IS_TRACKED} AND {duck.IN_RANGE}
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY run_date, ticker)),
used_figures AS (
    SELECT * EXCLUDE (table_name) FROM figures
    WHERE {duck.IS_TRACKED} AND period_type IN ('annual', 'quarterly')
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY run_date, ticker, kind, period_type)),
offered AS (
    SELECT 'stock_prices' AS table_name, ticker, date AS row_date, '' AS period_type,
        {duck.to_money("close")} AS amount, run_date, bar_id
    FROM used_bars
    UNION ALL
    SELECT table_name, ticker, period_date, period_type,
        max(money) FILTER (WHERE measure IN ('revenue', 'total_assets', 'free_cash_flow')),
        run_date, 0
    FROM used_figures JOIN (SELECT DISTINCT kind, table_name FROM measures) USING (kind)
    GROUP BY table_name, ticker, period_date, period_type, run_date),
added AS (
    FROM offered ANTI JOIN stored USING (table_name, ticker, row_date, period_type)
    WHERE run_date NOT IN (SELECT run_date FROM used_bars WHERE {_UNFIT_PRICE})
    QUALIFY 1 = row_number() OVER (
        PARTITION BY table_name, ticker, row_date, period_type ORDER BY run_date, bar_id))
SELECT table_name, ticker, count(*) AS total_rows, count(run_date) AS added_rows,
    max(row_date) AS last_date, sum(amount) AS measure_sum
FROM (FROM stored UNION ALL BY NAME FROM added) GROUP BY ALL"""


def register_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the watchlist's companies and return the companies table with new rows flagged."""
    store = create_scratch_store(spark, data_dir, COMPANIES)
    existing = store[COMPANIES].read().selectExpr("ticker", "true AS was_known")
    prepare.register_companies(store, read_table(spark, data_dir, WATCHLIST))
    companies = store[COMPANIES].read().join(existing, "ticker", "left")
    return companies.selectExpr(
        "* EXCEPT (created_at, was_known)", "was_known IS NULL AS is_new"
    )


REGISTER_COMPANIES_SQL = f"""
SELECT * EXCLUDE (created_at), false AS is_new FROM companies
UNION ALL
SELECT * EXCLUDE (entry_id), true FROM watchlist
WHERE length(ticker) <= 10 AND length(name) <= 100 AND NOT {duck.IS_TRACKED}
    AND coalesce(length(headquarters), 0) <= 100 AND coalesce(length(business_model), 0) <= 50
QUALIFY entry_id = min(entry_id) OVER (PARTITION BY ticker)"""


def init_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the store twice to exercise idempotency, then return its column statistics."""
    store = create_scratch_store(spark, data_dir, *STORED_TABLES)
    watchlist = read_table(spark, data_dir, WATCHLIST)
    prepare.prepare_store(store, watchlist)
    prepare.prepare_store(store, watchlist)
    return prepare.describe_store(store)


def _column_stats_sql(table: Table) -> str:
    source = f"({REGISTER_COMPANIES_SQL})" if table is COMPANIES else table.name
    return duck.union_all(
        [name for name in table.columns if name not in ("id", "created_at")],
        lambda name: f"""SELECT '{table.name}' AS table_name, '{name}' AS column_name,
            '{table.columns[name]}' AS data_type, count(*) AS row_count,
            count(TRY_CAST({name} AS {table.columns[name]})) AS filled_count
        FROM {source}""",
    )


INIT_STORE_SQL = duck.union_all(STORED_TABLES, _column_stats_sql)


def migrate_money_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Widen the stored money columns to the exact decimal type and return control totals."""
    store = create_scratch_store(spark, data_dir, *PERIODIC_TABLES)
    return prepare.describe_migration(store, prepare.migrate_money_columns(store))


MIGRATE_MONEY_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table.name}' AS table_name, '{name}' AS column_name,
        lower(typeof(min(old))) AS old_type, old_type <> 'decimal(20,2)' AS changed,
        count(*) AS row_count, count(amount) AS filled_count, sum(amount) AS total,
        min(amount) AS min_amount, max(amount) AS max_amount
    FROM (SELECT {name} AS old, TRY_CAST({name} AS DECIMAL(20,2)) AS amount FROM {table.name})"""
    for table in PERIODIC_TABLES
    for name in table.money_columns
)


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the fact tables into large files in scan order, then return table statistics."""
    store = create_scratch_store(spark, data_dir, *FACT_TABLES)
    compact.compact(store, min_folders=1, large_bytes=math.inf)
    return compact.describe_facts(store)


COMPACT_STORE_SQL = duck.union_all(
    FACT_TABLES,
    lambda table: f"""SELECT '{table.name}' AS table_name, count(*) AS row_count,
        min({table.date_column}) AS first_date, max({table.date_column}) AS last_date,
        max(id) AS highest_id
    FROM {table.name}""",
)


def load_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every staged run into the four tables and report committed, failed and skipped loads."""
    store = create_scratch_store(spark, data_dir, COMPANIES, *LOADED_TABLES)
    loads = load.load_runs(store, read_table(spark, data_dir, STAGED_FILES))
    return load_results.build_outcome_table(spark, loads)


LOAD_ALL_SQL = f"""
WITH {duck.strict_load_cte()}
SELECT run_date, table_name, status,
    (SELECT count(*) FROM staged_files f JOIN routes r USING (file_id)
     WHERE f.run_date = l.run_date AND r.table_name = l.table_name) AS file_count,
    offered_rows, invalid_rows,
    (SELECT count(*) FROM added a
     WHERE a.run_date = l.run_date AND a.table_name = l.table_name) AS added_rows
FROM loads l"""


def _load_table(spark: SparkSession, data_dir: str, table: LoadedTable) -> DataFrame:
    store = create_scratch_store(spark, data_dir, COMPANIES, table)
    load.load_runs(store, read_table(spark, data_dir, STAGED_FILES), [table])
    return load_results.read_loaded_rows(store, table)


def _typed_cells_sql(table: LoadedTable) -> str:
    amount_exprs = ", ".join(
        f"TRY_CAST({duck.number(duck.cell(label))} AS {table.columns[name]}) AS {name}"
        for name, label in table.labels.items()
    )
    if table is PRICES:
        return f"ticker, row_date AS date, {amount_exprs}, {duck.VOLUME} AS volume"
    return f"ticker, row_date AS period_date, period_type, {amount_exprs}"


def _loaded_table_sql(table: LoadedTable) -> str:
    return f"""
WITH {duck.strict_load_cte([table])}
SELECT * EXCLUDE (id), NULL::DATE AS loaded_run FROM {table.name}
UNION ALL
SELECT {_typed_cells_sql(table)}, run_date FROM added"""


def load_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged price files with strict type validation and return the updated table."""
    return _load_table(spark, data_dir, PRICES)


LOAD_PRICES_SQL = _loaded_table_sql(PRICES)


def load_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged income statements and return the updated table."""
    return _load_table(spark, data_dir, INCOME)


LOAD_INCOME_SQL = _loaded_table_sql(INCOME)


def load_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged balance sheets and return the updated table."""
    return _load_table(spark, data_dir, BALANCE)


LOAD_BALANCE_SQL = _loaded_table_sql(BALANCE)


def load_cashflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged cash flow statements and return the updated table."""
    return _load_table(spark, data_dir, CASH_FLOWS)


LOAD_CASHFLOW_SQL = _loaded_table_sql(CASH_FLOWS)


def load_operating_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged capacity, customer and recurring revenue metrics and return the updated table."""
    store = create_scratch_store(spark, data_dir, COMPANIES, OPERATING_METRICS)
    load.load_metrics(store, read_table(spark, data_dir, METRIC_FILES))
    return load_results.read_loaded_rows(store, OPERATING_METRICS)


_CAPACITY = duck.cell("Installed MW")
_CUSTOMERS = duck.cell("Customers")

LOAD_OPERATING_METRICS_SQL = rf"""
WITH {duck.CSV_ROWS_CTE.replace(STAGED_FILES.name, METRIC_FILES.name)},
offers AS (
    SELECT *, {duck.cell("ticker")} AS ticker, {duck.cell("period_type")} AS period_type,
        {duck.parse_date(duck.cell("period_date"))} AS period_date,
        TRY_CAST({duck.number(_CAPACITY)} AS DECIMAL(10,2)) AS installed_mw,
        TRY_CAST({duck.number(_CUSTOMERS, "DECIMAL(20,0)")} AS INT) AS customers,
        {duck.number(duck.cell("Recurring Revenue"))} AS recurring_revenue
    FROM csv_rows WHERE regexp_matches(file_name, '_metrics_(annual|quarterly)\.csv$'))
SELECT ticker, period_date, period_type, installed_mw, customers,
    TRY_CAST(recurring_revenue AS DECIMAL(20,2)) AS recurring_revenue, NULL::DATE AS loaded_run
FROM operating_metrics
UNION ALL
SELECT ticker, period_date, period_type, installed_mw, customers, recurring_revenue, run_date
FROM offers ANTI JOIN operating_metrics USING (ticker, period_date, period_type)
WHERE run_date NOT IN (
    SELECT run_date FROM offers
    WHERE NOT list_has_all(header, ['ticker', 'period_date', 'period_type']) OR period_date IS NULL
        OR length(ticker) > 10 OR length(period_type) > 10
        OR (ticker IS NOT NULL AND NOT {duck.IS_TRACKED})
        OR ({duck.is_number(_CAPACITY)} AND installed_mw IS NULL)
        OR ({duck.is_number(_CUSTOMERS)} AND customers IS NULL))
QUALIFY ticker IS NULL OR period_type IS NULL OR 1 = row_number() OVER (
    PARTITION BY ticker, period_date, period_type ORDER BY run_date, file_name, row_no)"""


def withdraw_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all runs, roll back the earliest, and return its rows with their replacements."""
    store = create_scratch_store(spark, data_dir, COMPANIES, *LOADED_TABLES)
    files = read_table(spark, data_dir, STAGED_FILES)
    run_dates = (attempt.run_date for attempt in load.load_runs(store, files))
    withdraw.withdraw_run(store, min(run_dates, default=date.max), files)
    return withdraw.describe_withdrawals(store)


WITHDRAW_RUN_SQL = f"""
WITH {duck.strict_load_cte()},
heirs AS (
    SELECT table_name, ticker, row_date, period_type, run_date AS new_run,
        {duck.number(duck.HEADLINE_CELL)} AS new_amount
    FROM offers JOIN loads USING (run_date, table_name)
    WHERE status = 'committed' AND run_date > (SELECT min(run_date) FROM staged_files)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY table_name, ticker, row_date, period_type
        ORDER BY run_date, file_name, row_no))
SELECT table_name, ticker, row_date, nullif(period_type, '') AS period_type,
    {duck.number(duck.HEADLINE_CELL)} AS old_amount, new_run, new_amount
FROM added LEFT JOIN heirs USING (table_name, ticker, row_date, period_type)
WHERE run_date = (SELECT min(run_date) FROM staged_files)"""


def load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load between two commits and resume it, counting visible rows at each stage."""
    store = create_scratch_store(spark, data_dir, COMPANIES, *LOADED_TABLES)
    return simulate_load_restart(store, read_table(spark, data_dir, STAGED_FILES))


LOAD_RESTART_SQL = f"""
WITH {duck.strict_load_cte()},
final_rows AS (
    SELECT table_name, 0 AS stage, ticker IS NULL OR period_type IS NULL AS has_null_key FROM stored
    UNION ALL
    SELECT table_name, CASE WHEN run_date > (SELECT min(run_date) FROM staged_files) THEN 3
        WHEN step >= 2 THEN 2 ELSE 1 END, has_null_key
    FROM added)
SELECT table_name, count(*) FILTER (WHERE stage = 0) AS rows_before,
    count(*) FILTER (WHERE stage <= 1) AS rows_at_stop,
    count(*) FILTER (WHERE stage <= 2) AS rows_after_first_run, count(stage) AS rows_final,
    count(*) FILTER (WHERE has_null_key) AS null_key_rows
FROM steps LEFT JOIN final_rows USING (table_name) GROUP BY ALL"""


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid staged rows, quarantine invalid rows, and return each row's outcome."""
    store = create_scratch_store(spark, data_dir, COMPANIES, *LOADED_TABLES)
    return quarantine.load_with_quarantine(
        store, read_table(spark, data_dir, STAGED_FILES)
    )


LOAD_WITH_QUARANTINE_SQL = f"""
WITH {duck.STAGED_ROWS_CTE}
SELECT file_id, table_name, row_no, CASE
    WHEN len(broken_rules) > 0 THEN 'quarantined'
    WHEN is_stored THEN 'already_stored'
    WHEN NOT has_null_key AND 1 < row_number() OVER (
        PARTITION BY broken_rules, table_name, ticker, row_date, period_type
        ORDER BY run_date, file_name, row_no) THEN 'duplicate'
    ELSE 'inserted' END AS outcome
FROM offers"""


def route_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each staged file to its target tables by file name, without reading its contents."""
    files = read_table(spark, data_dir, STAGED_FILES).drop("body")
    return staged.route_files(files, keep_unrouted=True)


ROUTE_FILES_SQL = f"""
WITH {duck.CSV_ROWS_CTE}
SELECT file_id, run_date, file_name, coalesce(table_name, 'unrouted') AS table_name
FROM staged_files LEFT JOIN routes USING (file_id)"""


def scan_mixed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per staged CSV cell, with the column label from its file's header.

    ``data_dir`` may also be a plain directory of CSV files.
    """
    if has_table(spark, data_dir, STAGED_FILES):
        return staged.scan_mixed_csv(read_staged_files(spark, data_dir))
    return staged.scan_mixed_csv(StagingFolder(spark, data_dir).files())


SCAN_MIXED_CSV_SQL = f"""
WITH {duck.CSV_ROWS_CTE}
SELECT file_id, row_no, label, nullif(cells[list_position(header, label)], '') AS cell
FROM (SELECT *, unnest(list_distinct(header)) AS label FROM csv_rows)
WHERE ends_with(file_name, '.csv') AND label <> ''"""


def conform_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the income load, returning every staged row conformed to the table schema."""
    return staged.conform_rows(read_staged_files(spark, data_dir), INCOME)


CONFORM_STATEMENT_SQL = f"""
WITH {duck.STAGED_ROWS_CTE}
SELECT file_id, row_no, {_typed_cells_sql(INCOME)}
FROM offers WHERE table_name = 'income_statements'"""
