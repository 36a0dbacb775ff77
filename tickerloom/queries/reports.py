"""Queries for the standard reports, dashboard data and ad-hoc SQL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs import adhoc, publish
from tickerloom.plans import reports
from tickerloom.queries import duckdb_terms as duck
from tickerloom.schema import (
    BALANCE,
    CASH_FLOWS,
    COMPANIES,
    INCOME,
    LOADED_TABLES,
    PRICES,
    WATCHLIST,
    Table,
)
from tickerloom.sources.tables import read_table, read_tables, create_scratch_store

# Tickers to filter a report by, or None to include all rows.
Tickers = Sequence[str] | None

_WITH_PREVIOUS = """(
    SELECT *, lag(revenue) OVER (PARTITION BY ticker ORDER BY period_date, id) AS prev_revenue
    FROM income_statements WHERE period_type = 'annual')"""


def _read_facts(
    spark: SparkSession, data_dir: str, table: Table, tickers: Tickers
) -> DataFrame:
    return reports.filter_by_tickers(read_table(spark, data_dir, table), tickers)


def revenue_trends(
    spark: SparkSession, data_dir: str, tickers: Tickers = None
) -> DataFrame:
    """Return annual revenue with prior-period revenue and year-over-year growth."""
    return reports.revenue_trends(_read_facts(spark, data_dir, INCOME, tickers))


REVENUE_TRENDS_SQL = f"""
SELECT ticker, period_date, revenue, prev_revenue,
    {duck.growth("revenue", "prev_revenue")} AS yoy_growth_pct
FROM {_WITH_PREVIOUS}"""


def revenue_growth(
    spark: SparkSession, data_dir: str, tickers: Tickers = None
) -> DataFrame:
    """Return annual revenue and year-over-year growth, without prior-period revenue."""
    return reports.revenue_growth(_read_facts(spark, data_dir, INCOME, tickers))


REVENUE_GROWTH_SQL = f"SELECT * EXCLUDE (prev_revenue) FROM ({REVENUE_TRENDS_SQL})"


def profitability(
    spark: SparkSession, data_dir: str, tickers: Tickers = None
) -> DataFrame:
    """Return annual net income and net margin."""
    return reports.profitability(_read_facts(spark, data_dir, INCOME, tickers))


PROFITABILITY_SQL = f"""
SELECT ticker, period_date, net_income, {duck.NET_MARGIN} AS net_margin_pct
FROM income_statements WHERE period_type = 'annual'"""


def stock_performance(
    spark: SparkSession, data_dir: str, tickers: Tickers = None
) -> DataFrame:
    """Return the average, minimum and maximum closing price per company and calendar year."""
    return reports.stock_performance(_read_facts(spark, data_dir, PRICES, tickers))


STOCK_PERFORMANCE_SQL = f"""
SELECT ticker, date_trunc('year', date)::DATE AS year,
    {duck.ratio("sum(close)", "count(close)")}::DECIMAL(10,2) AS avg_annual_price,
    min(close) AS min_price, max(close) AS max_price
FROM stock_prices GROUP BY ALL"""


def debt_levels(
    spark: SparkSession, data_dir: str, tickers: Tickers = None
) -> DataFrame:
    """Return annual debt, equity and debt-to-equity ratio."""
    return reports.debt_levels(_read_facts(spark, data_dir, BALANCE, tickers))


DEBT_LEVELS_SQL = f"""
SELECT ticker, period_date, total_debt, total_equity, {duck.DEBT_TO_EQUITY} AS debt_to_equity
FROM balance_sheets WHERE period_type = 'annual'"""


def free_cash_flow(
    spark: SparkSession, data_dir: str, tickers: Tickers = None
) -> DataFrame:
    """Return annual operating cash flow, capital expenditure and reported free cash flow."""
    return reports.free_cash_flow(_read_facts(spark, data_dir, CASH_FLOWS, tickers))


FREE_CASH_FLOW_SQL = """
SELECT ticker, period_date, operating_cash_flow, capital_expenditure, free_cash_flow
FROM cash_flows WHERE period_type = 'annual'"""


def cash_overview(
    spark: SparkSession, data_dir: str, tickers: Tickers = None
) -> DataFrame:
    """Return annual operating and free cash flow."""
    return reports.cash_overview(_read_facts(spark, data_dir, CASH_FLOWS, tickers))


CASH_OVERVIEW_SQL = (
    f"SELECT * EXCLUDE (capital_expenditure) FROM ({FREE_CASH_FLOW_SQL})"
)


def income_overview(
    spark: SparkSession, data_dir: str, tickers: Tickers = None
) -> DataFrame:
    """Return annual revenue, gross profit, net income, gross and net margins, and growth."""
    return reports.income_overview(_read_facts(spark, data_dir, INCOME, tickers))


INCOME_OVERVIEW_SQL = f"""
SELECT ticker, period_date, revenue, gross_profit, net_income,
    {duck.GROSS_MARGIN} AS gross_margin_pct, {duck.NET_MARGIN} AS net_margin_pct,
    {duck.growth("revenue", "prev_revenue", 1)} AS yoy_growth_pct
FROM {_WITH_PREVIOUS}"""


def price_history(
    spark: SparkSession, data_dir: str, tickers: Tickers = None
) -> DataFrame:
    """Return all daily closing prices, sorted for charting or export."""
    return reports.price_history(_read_facts(spark, data_dir, PRICES, tickers))


PRICE_HISTORY_SQL = "SELECT ticker, date, close FROM stock_prices"


def latest_kpi(
    spark: SparkSession, data_dir: str, tickers: Tickers = None
) -> DataFrame:
    """Return each company's latest annual revenue and that year's net margin, with display labels."""
    return reports.latest_kpi(_read_facts(spark, data_dir, INCOME, tickers))


LATEST_KPI_SQL = f"""
SELECT ticker, period_date, revenue, {duck.NET_MARGIN} AS net_margin_pct,
    '$' || {duck.ratio("revenue", "1000000000")} || 'B' AS revenue_label,
    {duck.ratio("net_margin_pct", "1", 1)} || '% net margin' AS margin_label
FROM income_statements WHERE {duck.IS_ANNUAL} AND revenue IS NOT NULL
QUALIFY period_date = max(period_date) OVER (PARTITION BY ticker)"""


def _series_sql(report_sql: str, metric: str) -> str:
    return f"SELECT ticker, period_date, {metric} FROM ({report_sql}) WHERE {metric} IS NOT NULL"


def series_revenue(
    spark: SparkSession, data_dir: str, tickers: Tickers = None
) -> DataFrame:
    """Return the time series for the revenue chart."""
    return reports.build_chart_series(
        income_overview(spark, data_dir, tickers), "revenue"
    )


SERIES_REVENUE_SQL = _series_sql(INCOME_OVERVIEW_SQL, "revenue")


def series_growth(
    spark: SparkSession, data_dir: str, tickers: Tickers = None
) -> DataFrame:
    """Return the time series for the revenue growth chart."""
    return reports.build_chart_series(
        income_overview(spark, data_dir, tickers), "yoy_growth_pct"
    )


SERIES_GROWTH_SQL = _series_sql(INCOME_OVERVIEW_SQL, "yoy_growth_pct")


def series_net_income(
    spark: SparkSession, data_dir: str, tickers: Tickers = None
) -> DataFrame:
    """Return the time series for the net income chart."""
    return reports.build_chart_series(
        profitability(spark, data_dir, tickers), "net_income"
    )


SERIES_NET_INCOME_SQL = _series_sql(INCOME_OVERVIEW_SQL, "net_income")


def series_net_margin(
    spark: SparkSession, data_dir: str, tickers: Tickers = None
) -> DataFrame:
    """Return the time series for the net margin chart."""
    return reports.build_chart_series(
        profitability(spark, data_dir, tickers), "net_margin_pct"
    )


SERIES_NET_MARGIN_SQL = _series_sql(INCOME_OVERVIEW_SQL, "net_margin_pct")


def series_gross_margin(
    spark: SparkSession, data_dir: str, tickers: Tickers = None
) -> DataFrame:
    """Return the time series for the gross margin chart."""
    return reports.build_chart_series(
        income_overview(spark, data_dir, tickers), "gross_margin_pct"
    )


SERIES_GROSS_MARGIN_SQL = _series_sql(INCOME_OVERVIEW_SQL, "gross_margin_pct")


def series_debt_to_equity(
    spark: SparkSession, data_dir: str, tickers: Tickers = None
) -> DataFrame:
    """Return the time series for the debt-to-equity chart."""
    return reports.build_chart_series(
        debt_levels(spark, data_dir, tickers), "debt_to_equity"
    )


SERIES_DEBT_TO_EQUITY_SQL = _series_sql(DEBT_LEVELS_SQL, "debt_to_equity")


def series_free_cash_flow(
    spark: SparkSession, data_dir: str, tickers: Tickers = None
) -> DataFrame:
    """Return the time series for the free cash flow chart."""
    return reports.build_chart_series(
        cash_overview(spark, data_dir, tickers), "free_cash_flow"
    )


SERIES_FREE_CASH_FLOW_SQL = _series_sql(FREE_CASH_FLOW_SQL, "free_cash_flow")


def report_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five standard reports and return their metrics in long format."""
    store = create_scratch_store(spark, data_dir)
    publish.publish_reports(store, *read_tables(spark, data_dir, *LOADED_TABLES))
    return publish.read_report_metrics(store)


def _long_form_sql(name: str, report_sql: str, time: str, *metrics: str) -> str:
    metric_names = ", ".join(f"'{metric}'" for metric in metrics)
    amount_exprs = ", ".join(f"{metric}::DECIMAL(38,2)" for metric in metrics)
    return f"""SELECT '{name}' AS report, ticker, {time} AS period_date,
        unnest([{metric_names}]) AS metric, unnest([{amount_exprs}]) AS amount FROM ({report_sql})"""


REPORT_PACK_SQL = duck.union_all(
    [
        (
            "revenue_trends",
            REVENUE_TRENDS_SQL,
            "period_date",
            "revenue",
            "yoy_growth_pct",
        ),
        (
            "profitability",
            PROFITABILITY_SQL,
            "period_date",
            "net_income",
            "net_margin_pct",
        ),
        (
            "free_cash_flow",
            FREE_CASH_FLOW_SQL,
            "period_date",
            *CASH_FLOWS.money_columns,
        ),
        (
            "debt_levels",
            DEBT_LEVELS_SQL,
            "period_date",
            "total_debt",
            "total_equity",
            "debt_to_equity",
        ),
        (
            "stock_performance",
            STOCK_PERFORMANCE_SQL,
            "year",
            "avg_annual_price",
            "min_price",
            "max_price",
        ),
    ],
    lambda report_spec: _long_form_sql(*report_spec),
)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard's tables, series and cards, and return all chart data points."""
    store = create_scratch_store(spark, data_dir)
    publish.publish_dashboard(store, *read_tables(spark, data_dir, *LOADED_TABLES))
    return publish.read_chart_points(store)


DASHBOARD_REFRESH_SQL = f"""
SELECT chart, ticker, point_date, amount::DECIMAL(38,2) AS amount FROM (
    SELECT 'close', * FROM ({PRICE_HISTORY_SQL})
    UNION ALL SELECT 'revenue', * FROM ({SERIES_REVENUE_SQL})
    UNION ALL SELECT 'net_income', * FROM ({SERIES_NET_INCOME_SQL})
    UNION ALL SELECT 'net_margin_pct', * FROM ({SERIES_NET_MARGIN_SQL})
    UNION ALL SELECT 'gross_margin_pct', * FROM ({SERIES_GROSS_MARGIN_SQL})
    UNION ALL SELECT 'debt_to_equity', * FROM ({SERIES_DEBT_TO_EQUITY_SQL})
    UNION ALL SELECT 'free_cash_flow', * FROM ({SERIES_FREE_CASH_FLOW_SQL})
    UNION ALL SELECT 'yoy_growth_pct', ticker, period_date, yoy_growth_pct::DECIMAL(38,2)
        FROM ({SERIES_GROWTH_SQL})
) points(chart, ticker, point_date, amount)"""


_REVENUE_AND_DEBT_BY_HEADQUARTERS = """
SELECT headquarters, CAST(year(period_date) AS INT) AS fiscal_year,
    count(DISTINCT ticker) AS company_count,
    sum(CAST(revenue AS DECIMAL(38,2))) AS total_revenue,
    sum(CAST(total_debt AS DECIMAL(38,2))) AS total_debt
FROM income_statements
JOIN balance_sheets USING (ticker, period_date, period_type)
JOIN companies USING (ticker)
WHERE period_type = 'annual'
GROUP BY ALL"""


def adhoc_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an example ad-hoc query that aggregates revenue and debt by headquarters and year."""
    return adhoc.run_sql(spark, data_dir, _REVENUE_AND_DEBT_BY_HEADQUARTERS)


ADHOC_SQL_SQL = _REVENUE_AND_DEBT_BY_HEADQUARTERS


def chosen_companies_report(
    spark: SparkSession, data_dir: str, tickers: Tickers = None
) -> DataFrame:
    """Publish reports for ``tickers`` (default: the watchlist) and return the company cards."""
    store = create_scratch_store(spark, data_dir)
    selection = read_table(spark, data_dir, WATCHLIST) if tickers is None else tickers
    publish.publish_selected_companies(
        store, selection, *read_tables(spark, data_dir, COMPANIES, *LOADED_TABLES)
    )
    return store[publish.COMPANY_CARDS].read()


CHOSEN_COMPANIES_REPORT_SQL = f"""
SELECT ticker, entry_id, name, period_date, revenue, gross_margin_pct, net_margin_pct,
    yoy_growth_pct, debt_to_equity, free_cash_flow, close_date, close
FROM (SELECT ticker, min(entry_id) AS entry_id FROM watchlist WHERE ticker IS NOT NULL GROUP BY ALL)
LEFT JOIN companies USING (ticker)
LEFT JOIN (
    FROM ({INCOME_OVERVIEW_SQL}) WHERE revenue IS NOT NULL
    QUALIFY period_date = max(period_date) OVER (PARTITION BY ticker)) USING (ticker)
LEFT JOIN ({DEBT_LEVELS_SQL}) USING (ticker, period_date)
LEFT JOIN ({FREE_CASH_FLOW_SQL}) USING (ticker, period_date)
LEFT JOIN (
    SELECT ticker, max(date) AS close_date, arg_max(close, date) AS close
    FROM stock_prices WHERE close IS NOT NULL GROUP BY ticker) USING (ticker)"""
