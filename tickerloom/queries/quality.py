"""Data quality checks for the feeds, staged files and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerloom.plans import feed_quality, near_misses, staged_quality, store_quality
from tickerloom.queries import duckdb_terms as duck
from tickerloom.schema import (
    COMPANIES,
    FACT_TABLES,
    LOADED_TABLES,
    PRICE_FEED,
    PRICES,
    STAGED_FILES,
    STATEMENT_FEED,
    WATCHLIST,
)
from tickerloom.sources.tables import (
    read_tables_as_dict,
    read_staged_files,
    read_statement_feed,
    read_table,
    read_tables,
)


def missing_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the datasets for which a tracked company has no usable data in any run."""
    tables = read_tables(spark, data_dir, COMPANIES, PRICE_FEED, STATEMENT_FEED)
    return feed_quality.missing_feeds(*tables)


MISSING_FEEDS_SQL = f"""
WITH {duck.BARS_CTE}, {duck.FIGURES_CTE},
landed AS (
    SELECT ticker, 'stock_prices' AS dataset, {duck.IN_RANGE} AS usable FROM bars
    UNION ALL
    SELECT ticker, kind || '_' || period_type, line_id IN (SELECT line_id FROM cells) FROM lines)
SELECT ticker, dataset, CASE count(usable) WHEN 0 THEN 'absent' ELSE 'empty' END AS reason
FROM (
    SELECT ticker, unnest(['stock_prices', 'income_annual', 'income_quarterly', 'balance_annual',
        'balance_quarterly', 'cashflow_annual', 'cashflow_quarterly']) AS dataset
    FROM companies)
LEFT JOIN landed USING (ticker, dataset)
GROUP BY ticker, dataset HAVING bool_or(usable) IS NOT TRUE"""


def orphan_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers in the feeds or staged files that are missing from the companies table."""
    return feed_quality.orphan_tickers(
        *read_tables(spark, data_dir, PRICE_FEED, STATEMENT_FEED),
        read_staged_files(spark, data_dir),
        *read_tables(spark, data_dir, COMPANIES, WATCHLIST),
    )


ORPHAN_TICKERS_SQL = f"""
WITH {duck.BARS_CTE}, {duck.CSV_ROWS_CTE},
mentions AS (
    SELECT 'price_feed' AS source, ticker, run_date FROM bars
    UNION ALL
    (SELECT DISTINCT ON (line_id) 'statement_feed', ticker, run_date FROM statement_feed)
    UNION ALL
    SELECT 'staged_files', {duck.cell("ticker")}, run_date
    FROM csv_rows WHERE file_id IN (SELECT file_id FROM routes))
SELECT source, ticker, count(*) AS row_count, min(run_date) AS first_run, max(run_date) AS last_run,
    EXISTS (SELECT 1 FROM watchlist w WHERE w.ticker = m.ticker) AS on_watchlist
FROM mentions m WHERE ticker IS NOT NULL AND NOT {duck.IS_TRACKED} GROUP BY source, ticker"""


def misspelled_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown tickers that match a tracked ticker after trimming and case normalization."""
    return near_misses.misspelled_tickers(
        *read_tables(spark, data_dir, PRICE_FEED, STATEMENT_FEED),
        read_staged_files(spark, data_dir),
        read_table(spark, data_dir, COMPANIES),
    )


MISSPELLED_TICKERS_SQL = f"""
SELECT source, o.ticker, row_count, CASE count(*) WHEN 1 THEN min(c.ticker) END AS meant_ticker,
    count(*) AS candidate_count
FROM ({ORPHAN_TICKERS_SQL}) o
JOIN companies c ON {duck.normalize_text("o.ticker")} = {duck.normalize_text("c.ticker")}
GROUP BY ALL"""


def mislabelled_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find figures that loads skip because their label differs in case or padding."""
    return near_misses.mislabelled_figures(read_statement_feed(spark, data_dir))


MISLABELLED_FIGURES_SQL = f"""
WITH {duck.FIGURES_CTE}
SELECT ticker, period_type, period_date, m.measure, f.label, money AS amount, run_date, fetch_id
FROM figures f JOIN measures m ON f.kind = m.kind AND {duck.normalize_text("f.label")} = lower(m.label)
WHERE money IS NOT NULL
QUALIFY f.label <> m.label AND 1 = row_number() OVER (
    PARTITION BY ticker, period_type, period_date, m.measure
    ORDER BY run_date DESC, fetch_id DESC, f.label = m.label DESC, f.label DESC)"""


def line_item_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the coverage of each vendor line item and whether it is loaded."""
    return feed_quality.line_item_coverage(read_statement_feed(spark, data_dir))


LINE_ITEM_COVERAGE_SQL = f"""
WITH {duck.FIGURES_CTE},
labels AS (
    SELECT l.kind, l.label, l.measure, count(DISTINCT line_id) AS line_count,
        count(DISTINCT l.ticker) AS ticker_count, count(cell_no) AS cell_count,
        count(*) FILTER (WHERE isfinite(amount)) AS filled_count
    FROM lines l LEFT JOIN cells USING (line_id) WHERE l.label IS NOT NULL GROUP BY ALL),
kinds AS (
    SELECT kind, count(DISTINCT ticker) AS tickers FROM lines WHERE label IS NOT NULL GROUP BY kind)
SELECT labels.*, {duck.percent("ticker_count", "tickers")} AS coverage_pct
FROM labels JOIN kinds USING (kind)"""


def approx_feed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of tickers and daily bars, per run and cumulatively."""
    return feed_quality.approx_feed_keys(read_table(spark, data_dir, PRICE_FEED))


def frequent_feed_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers that account for at least 1% of the price feed's rows."""
    return feed_quality.frequent_feed_tickers(read_table(spark, data_dir, PRICE_FEED))


FREQUENT_FEED_TICKERS_SQL = """
SELECT ticker, count(*) AS row_estimate, (SELECT count(*) FROM price_feed) AS total_rows
FROM price_feed GROUP BY ticker HAVING 100 * count(*) >= (SELECT count(*) FROM price_feed)"""


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every staged row that would fail to load, with each constraint it violates."""
    files = read_staged_files(spark, data_dir)
    return staged_quality.constraint_violations(
        files, read_table(spark, data_dir, COMPANIES)
    )


CONSTRAINT_VIOLATIONS_SQL = f"""
WITH {duck.STAGED_ROWS_CTE}
SELECT file_id, table_name, row_no, unnest(broken_rules) AS rule, ticker FROM offers"""


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each staged file's target table, row count and number of rows already stored."""
    files = read_staged_files(spark, data_dir)
    return staged_quality.load_audit(
        files, read_tables_as_dict(spark, data_dir, LOADED_TABLES)
    )


LOAD_AUDIT_SQL = f"""
WITH {duck.STAGED_ROWS_CTE}
SELECT file_id, coalesce(table_name, 'unrouted') AS table_name, run_date, file_name,
    (SELECT count(*) FROM csv_rows c WHERE c.file_id = f.file_id) AS rows_offered,
    (SELECT count(*) FROM offers o
     WHERE o.file_id = f.file_id AND o.table_name = r.table_name AND is_stored) AS already_stored
FROM staged_files f LEFT JOIN routes r USING (file_id)"""


def unparsed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged amounts that lenient parsing silently converts to null."""
    return staged_quality.unparsed_amounts(read_staged_files(spark, data_dir))


UNPARSED_AMOUNTS_SQL = f"""
WITH {duck.CSV_ROWS_CTE}, {duck.MEASURES_CTE}
SELECT measure, cell,
    CASE WHEN {duck.is_number("cell")} THEN 'too_large' ELSE 'not_a_number' END AS reason,
    count(*) AS cell_count, count(DISTINCT file_id) AS file_count
FROM (
    SELECT file_id, measure, cells[list_position(header, label)] AS cell
    FROM csv_rows JOIN routes USING (file_id) JOIN measures USING (table_name))
WHERE cell <> '' AND {duck.number("cell")} IS NULL GROUP BY measure, cell"""


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: columns added to or removed from a staged file between runs."""
    return staged_quality.header_drift(read_table(spark, data_dir, STAGED_FILES))


HEADER_DRIFT_SQL = f"""
WITH {duck.CSV_ROWS_CTE},
versions AS (
    SELECT file_name, run_date, header, lag(run_date) OVER runs AS previous_run,
        lag(header) OVER runs AS previous_header
    FROM staged_files JOIN headers USING (file_id) WHERE ends_with(file_name, '.csv')
    WINDOW runs AS (PARTITION BY file_name ORDER BY run_date))
SELECT DISTINCT file_name, run_date, label, previous_run,
    CASE WHEN list_contains(header, label) THEN 'added' ELSE 'removed' END AS change_type
FROM (SELECT *, unnest(list_concat(header, previous_header)) AS label FROM versions)
WHERE label <> '' AND list_contains(header, label) <> list_contains(previous_header, label)"""


def implausible_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored prices and statements that pass the constraints but fail consistency checks."""
    return store_quality.implausible_facts(
        read_tables_as_dict(spark, data_dir, LOADED_TABLES)
    )


IMPLAUSIBLE_FACTS_SQL = """
WITH checks(table_name, id, ticker, row_date, findings) AS (
    SELECT 'stock_prices', id, ticker, date, [
        if(open <= 0 OR high <= 0 OR low <= 0 OR close <= 0, 'nonpositive_price', NULL),
        if(high < low, 'high_below_low', NULL),
        if(open > high OR close > high OR open < low OR close < low, 'outside_range', NULL),
        if(volume < 0, 'negative_volume', NULL)]
    FROM stock_prices
    UNION ALL
    SELECT 'income_statements', id, ticker, period_date, [
        if(revenue < 0, 'negative_revenue', NULL),
        if(gross_profit > revenue, 'gross_above_revenue', NULL)]
    FROM income_statements
    UNION ALL
    SELECT 'balance_sheets', id, ticker, period_date, [
        if(cash > total_assets, 'cash_above_assets', NULL),
        if(total_debt + total_equity > total_assets, 'claims_above_assets', NULL)]
    FROM balance_sheets
    UNION ALL
    SELECT 'cash_flows', id, ticker, period_date, [
        if(free_cash_flow <> operating_cash_flow + capital_expenditure,
            'free_cash_flow_mismatch', NULL)]
    FROM cash_flows)
FROM (SELECT table_name, id, unnest(findings) AS rule, ticker, row_date FROM checks)
WHERE rule IS NOT NULL"""


def store_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts and lag behind the latest data for each stored table and company."""
    companies = read_table(spark, data_dir, COMPANIES)
    return store_quality.store_freshness(
        companies, read_tables_as_dict(spark, data_dir, FACT_TABLES)
    )


STORE_FRESHNESS_SQL = duck.union_all(
    FACT_TABLES,
    lambda table: f"""
    SELECT ticker, '{table.name}' AS table_name, count(id) AS row_count,
        count(id) FILTER (WHERE coalesce({", ".join(table.value_columns)}) IS NULL) AS empty_rows,
        min({table.date_column}) AS first_date, max({table.date_column}) AS last_date,
        ((SELECT max({table.date_column}) FROM {table.name}) - last_date)::INT AS days_behind
    FROM companies LEFT JOIN {table.name} USING (ticker) GROUP BY ticker""",
)


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each stored price history and count the days the feed could backfill."""
    return store_quality.price_gaps(*read_tables(spark, data_dir, PRICES, PRICE_FEED))


PRICE_GAPS_SQL = f"""
WITH {duck.BARS_CTE},
between_rows AS (
    SELECT *, after_date + unnest(range(1, before_date - after_date))::INT AS date
    FROM (
        SELECT ticker, lag(date) OVER (PARTITION BY ticker ORDER BY date) AS after_date,
            date AS before_date
        FROM stock_prices WHERE ticker IS NOT NULL))
SELECT ticker, after_date, before_date, count(*)::INT AS missing_weekdays,
    count(offered) AS fillable_days
FROM between_rows
LEFT JOIN (SELECT DISTINCT ticker, date, true AS offered FROM bars WHERE isfinite(close))
    USING (ticker, date)
WHERE isodow(date) <= 5 GROUP BY ALL HAVING count(*) >= 3"""
