"""Financial statement queries: trends, cross-statement ratios and peer comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerloom.plans import fundamentals, peers
from tickerloom.queries import duckdb_terms as duck
from tickerloom.schema import (
    BALANCE,
    CASH_FLOWS,
    COMPANIES,
    INCOME,
    OPERATING_METRICS,
    STATEMENT_TABLES,
)
from tickerloom.sources.tables import read_table, read_tables


def quarterly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarter-on-quarter and year-on-year revenue growth."""
    return fundamentals.quarterly_growth(read_table(spark, data_dir, INCOME))


QUARTERLY_GROWTH_SQL = f"""
WITH quarters AS (SELECT * FROM income_statements WHERE {duck.IS_QUARTERLY})
SELECT *, {duck.growth("revenue", "prev_revenue")} AS qoq_growth_pct,
    {duck.growth("revenue", "year_ago_revenue")} AS yoy_growth_pct
FROM (
    SELECT ticker, period_date, revenue,
        lag(revenue) OVER (PARTITION BY ticker ORDER BY period_date) AS prev_revenue,
        (SELECT e.revenue FROM quarters e
         WHERE e.ticker = q.ticker AND date_diff('month', e.period_date, q.period_date) = 12
         ORDER BY e.period_date DESC LIMIT 1) AS year_ago_revenue
    FROM quarters q)"""


def trailing_twelve_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, net income, margin and free cash flow over the trailing four quarters."""
    return fundamentals.trailing_twelve_months(
        *read_tables(spark, data_dir, INCOME, CASH_FLOWS)
    )


def _trailing_sum_sql(table_name: str, measure: str) -> str:
    return f"""(SELECT CASE count(e.{measure}) WHEN 4 THEN sum(e.{measure}) END FROM {table_name} e
        WHERE e.ticker = q.ticker AND e.period_type = 'quarterly' AND e.period_date
            BETWEEN date_trunc('month', q.period_date) - INTERVAL 11 MONTH AND q.period_date
        ) AS ttm_{measure}"""


TRAILING_TWELVE_MONTHS_SQL = f"""
SELECT *, {duck.percent("ttm_net_income", "ttm_revenue")} AS ttm_net_margin_pct
FROM (
    SELECT ticker, period_date,
        {_trailing_sum_sql("income_statements", "revenue")},
        {_trailing_sum_sql("income_statements", "net_income")},
        {_trailing_sum_sql("cash_flows", "free_cash_flow")}
    FROM income_statements q WHERE {duck.IS_QUARTERLY})"""


def quarterly_annual_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each fiscal year's quarterly figures sum to its annual figure."""
    tables = read_tables(spark, data_dir, INCOME, CASH_FLOWS)
    return fundamentals.quarterly_annual_reconciliation(*tables)


_FLOWS = f"""flows AS (
    FROM income_statements UNPIVOT INCLUDE NULLS (
        amount FOR measure IN ({", ".join(INCOME.money_columns)}))
    UNION ALL
    FROM cash_flows UNPIVOT INCLUDE NULLS (
        amount FOR measure IN ({", ".join(CASH_FLOWS.money_columns)})))"""

QUARTERLY_ANNUAL_RECONCILIATION_SQL = f"""
WITH {_FLOWS}
SELECT y.ticker, y.period_date, y.measure, y.amount AS annual_amount,
    count(q.amount) AS quarter_count, sum(q.amount) AS quarter_sum,
    CASE quarter_count WHEN 4 THEN y.amount - quarter_sum END AS difference,
    CASE WHEN y.amount IS NULL OR quarter_count <> 4 THEN 'incomplete'
        WHEN y.amount = quarter_sum THEN 'match' ELSE 'mismatch' END AS status
FROM flows y
LEFT JOIN flows q ON q.ticker = y.ticker AND q.measure = y.measure AND q.period_type = 'quarterly'
    AND date_diff('month', q.period_date, y.period_date) BETWEEN 0 AND 11
WHERE y.period_type = 'annual' AND y.ticker IS NOT NULL
GROUP BY y.ticker, y.period_date, y.measure, y.amount"""


def implied_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive missing quarterly figures from the annual figure and the other three quarters."""
    return fundamentals.implied_quarters(
        *read_tables(spark, data_dir, INCOME, CASH_FLOWS)
    )


IMPLIED_QUARTERS_SQL = f"""
WITH {_FLOWS},
pairs AS (
    SELECT y.*, q.amount AS part, date_diff('month', q.period_date, y.period_date) AS months_back
    FROM flows y JOIN flows q USING (ticker, measure)
    WHERE y.period_type = 'annual' AND q.period_type = 'quarterly' AND months_back BETWEEN 0 AND 11
        AND y.amount IS NOT NULL AND q.amount IS NOT NULL)
SELECT ticker, period_date AS fiscal_year_end, measure,
    last_day(period_date - to_months((3 + 6 + 9 - sum(months_back))::INT)) AS quarter_end,
    amount - sum(part) AS implied_amount
FROM pairs GROUP BY ticker, period_date, measure, amount
HAVING count(*) = 3 AND count(DISTINCT months_back) FILTER (WHERE months_back % 3 = 0) = 3"""


def company_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute financial ratios across the three statements, per company and year."""
    tables = read_tables(spark, data_dir, *STATEMENT_TABLES, COMPANIES)
    return fundamentals.company_fundamentals(*tables)


COMPANY_FUNDAMENTALS_SQL = f"""
SELECT ticker, period_date, name, business_model,
    (i.id IS NOT NULL)::INT + (b.id IS NOT NULL)::INT + (c.id IS NOT NULL)::INT AS statement_count,
    {duck.percent("net_income", "total_assets")} AS return_on_assets_pct,
    {duck.percent("net_income", "total_equity")} AS return_on_equity_pct,
    {duck.percent("operating_income", "revenue")} AS operating_margin_pct,
    {duck.ratio("total_debt - cash", "ebitda")} AS net_debt_to_ebitda,
    {duck.percent("free_cash_flow", "revenue")} AS fcf_margin_pct
FROM (FROM income_statements WHERE {duck.IS_ANNUAL}) i
FULL JOIN (FROM balance_sheets WHERE {duck.IS_ANNUAL}) b USING (ticker, period_date)
FULL JOIN (FROM cash_flows WHERE {duck.IS_ANNUAL}) c USING (ticker, period_date)
LEFT JOIN companies USING (ticker)"""


def revenue_decline_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each decline in annual revenue by the change in gross margin."""
    return fundamentals.revenue_decline_diagnosis(read_table(spark, data_dir, INCOME))


REVENUE_DECLINE_DIAGNOSIS_SQL = f"""
SELECT ticker, period_date, {duck.growth("revenue", "previous")} AS growth_pct,
    gross_margin_pct, prev_margin_pct, gross_margin_pct - prev_margin_pct AS margin_change,
    CASE WHEN margin_change >= -2 THEN 'volume' WHEN margin_change < -2 THEN 'price_or_cost'
        ELSE 'unknown' END AS diagnosis
FROM (
    SELECT *, lag(revenue) OVER years AS previous,
        lag(gross_margin_pct) OVER years AS prev_margin_pct
    FROM (SELECT *, {duck.GROSS_MARGIN} AS gross_margin_pct FROM income_statements)
    WHERE {duck.IS_ANNUAL}
    WINDOW years AS (PARTITION BY ticker ORDER BY period_date))
WHERE revenue > 0 AND previous > revenue"""


def multi_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each company's compound revenue growth, gross margin range and loss years."""
    return fundamentals.multi_year_summary(read_table(spark, data_dir, INCOME))


MULTI_YEAR_SUMMARY_SQL = f"""
SELECT ticker, count(*) AS period_count,
    min(period_date) AS first_date, max(period_date) AS last_date,
    CASE WHEN last_date - first_date >= 360 THEN pow(
        arg_max(revenue, period_date)::DOUBLE / arg_min(revenue, period_date)::DOUBLE,
        365.25 / (last_date - first_date)) END AS growth_factor,
    min({duck.GROSS_MARGIN}) AS min_margin_pct, max({duck.GROSS_MARGIN}) AS max_margin_pct,
    count(*) FILTER (WHERE net_income < 0) AS loss_periods
FROM income_statements WHERE {duck.IS_ANNUAL} AND revenue > 0 GROUP BY ticker"""


def cash_burn_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive quarters of negative free cash flow and the runway after each streak."""
    return fundamentals.cash_burn_streaks(
        *read_tables(spark, data_dir, CASH_FLOWS, BALANCE)
    )


CASH_BURN_STREAKS_SQL = f"""
WITH marked AS (
    SELECT *, CASE WHEN free_cash_flow < 0 AND lag(free_cash_flow) OVER quarters < 0
        AND date_diff('month', lag(period_date) OVER quarters, period_date) = 3
        THEN NULL ELSE period_date END AS opening
    FROM cash_flows WHERE {duck.IS_QUARTERLY}
    WINDOW quarters AS (PARTITION BY ticker ORDER BY period_date)),
streaks AS (
    SELECT ticker, start_date, max(period_date) AS end_date, count(*) AS quarter_count,
        -sum(free_cash_flow) AS cash_burned
    FROM (
        SELECT *, max(opening) OVER (PARTITION BY ticker ORDER BY period_date) AS start_date
        FROM marked)
    GROUP BY ALL HAVING quarter_count >= 2)
SELECT s.*, cash AS ending_cash,
    {duck.ratio("cash * quarter_count::INT", "cash_burned")} AS runway_quarters
FROM streaks s
LEFT JOIN balance_sheets b
    ON b.ticker = s.ticker AND b.period_date = s.end_date AND b.period_type = 'quarterly'"""


def operating_unit_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare installed capacity, customers and recurring revenue to reported revenue and debt."""
    tables = read_tables(spark, data_dir, OPERATING_METRICS, INCOME, BALANCE)
    return fundamentals.operating_unit_economics(*tables)


OPERATING_UNIT_ECONOMICS_SQL = f"""
SELECT ticker, period_type, period_date,
    (installed_mw - lag(installed_mw) OVER series)::DECIMAL(38,2) AS added_mw,
    customers::BIGINT - lag(customers) OVER series AS added_customers,
    {duck.percent("recurring_revenue", "revenue")} AS recurring_share_pct,
    {duck.ratio("recurring_revenue", "customers")} AS recurring_per_customer,
    {duck.ratio("total_debt", "installed_mw")} AS debt_per_mw
FROM operating_metrics
LEFT JOIN income_statements USING (ticker, period_date, period_type)
LEFT JOIN balance_sheets USING (ticker, period_date, period_type)
WHERE ticker IS NOT NULL AND period_type IN ('annual', 'quarterly')
WINDOW series AS (PARTITION BY ticker, period_type ORDER BY period_date)"""


def business_model_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross margins per business model and year, with subtotals and a grand total."""
    return peers.business_model_margins(
        *read_tables(spark, data_dir, INCOME, COMPANIES)
    )


BUSINESS_MODEL_MARGINS_SQL = f"""
SELECT CASE grouping(business_model, fiscal_year)
        WHEN 0 THEN 'model_year' WHEN 1 THEN 'model' ELSE 'total' END AS grain,
    business_model, fiscal_year, count(DISTINCT ticker) AS company_count,
    sum(revenue) AS total_revenue,
    {duck.percent("sum(gross_profit)", "sum(revenue)")} AS gross_margin_pct,
    list_sort(list(margin))[(count(*) + 1) // 2] AS median_margin_pct
FROM (
    SELECT *, year(period_date)::INT AS fiscal_year, {duck.GROSS_MARGIN} AS margin
    FROM income_statements JOIN companies USING (ticker)
    WHERE period_type = 'annual' AND revenue > 0 AND gross_profit IS NOT NULL)
GROUP BY ROLLUP (business_model, fiscal_year) HAVING count(*) > 0"""


def peer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies by revenue and net margin within each business model and year."""
    return peers.peer_ranking(*read_tables(spark, data_dir, INCOME, COMPANIES))


PEER_RANKING_SQL = f"""
WITH members AS (
    SELECT ticker, year(period_date)::INT AS fiscal_year, business_model, revenue,
        {duck.NET_MARGIN} AS net_margin_pct
    FROM income_statements JOIN companies USING (ticker)
    WHERE period_type = 'annual' AND revenue > 0 AND net_income IS NOT NULL
    QUALIFY period_date = max(period_date) OVER (PARTITION BY ticker, year(period_date)))
SELECT *, {duck.percent("revenue", "sum(revenue) OVER peers")} AS revenue_share_pct,
    rank() OVER (peers ORDER BY revenue DESC) AS revenue_rank,
    rank() OVER (peers ORDER BY net_margin_pct DESC) AS margin_rank,
    count(*) OVER peers AS peer_count
FROM members WINDOW peers AS (PARTITION BY fiscal_year, business_model)"""


def approx_ratio_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of margins and leverage per business model and year."""
    return peers.approx_ratio_bands(
        *read_tables(spark, data_dir, INCOME, BALANCE, COMPANIES)
    )
