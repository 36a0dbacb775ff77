"""Standard reports: growth, profitability, yearly prices, leverage and cash flow.

Every report is sorted by ticker (nulls last) and then by date. Rows with a null ticker are
treated as one group. Statement reports default to annual periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr

from tickerloom.functions.numbers import growth_percent, mean_price, percent, ratio
from tickerloom.functions.sql import literal, literals, aliased_columns
from tickerloom.operators.keyed import last_per_key
from tickerloom.operators.ordered import BlockSpec, id_block, with_previous

GROSS_MARGIN = percent("gross_profit", "revenue")
NET_MARGIN = percent("net_income", "revenue")
DEBT_TO_EQUITY = ratio("total_debt", "total_equity")


def filter_by_tickers(
    df: DataFrame, tickers: DataFrame | Sequence[str] | None
) -> DataFrame:
    """Filter to the given tickers, or keep all rows if None. A list is pushed down to the scan."""
    if tickers is None:
        return df
    if isinstance(tickers, DataFrame):
        return df.join(tickers, "ticker", "left_semi")
    return df.filter(f"ticker IN ({literals(tickers)})" if tickers else "false")


def filter_by_period_type(
    statements: DataFrame, period_type: str = "annual"
) -> DataFrame:
    """Filter statements to an exact match on period type."""
    return statements.filter(f"period_type = {literal(period_type)}")


def filter_company_periods(
    statements: DataFrame, period_type: str = "annual"
) -> DataFrame:
    """Filter by period type and drop null tickers, leaving at most one row per ticker and date."""
    return statements.filter(
        f"period_type = {literal(period_type)} AND ticker IS NOT NULL"
    )


def sort_for_report(df: DataFrame, date_column: str = "period_date") -> DataFrame:
    return df.orderBy(asc_nulls_last("ticker"), date_column)


def revenue_trends(income: DataFrame, period_type: str = "annual") -> DataFrame:
    """Report revenue, the previous row's revenue and the growth rate, regardless of date gaps."""
    return _with_previous_revenue(income, period_type).selectExpr(
        "ticker",
        "period_date",
        "revenue",
        "prev_revenue",
        f"{growth_percent('revenue', 'prev_revenue')} AS yoy_growth_pct",
    )


def revenue_growth(income: DataFrame, period_type: str = "annual") -> DataFrame:
    """Return revenue and revenue growth for the report pack."""
    return revenue_trends(income, period_type).drop("prev_revenue")


def profitability(income: DataFrame, period_type: str = "annual") -> DataFrame:
    """Report net income and net margin."""
    return _sort_fact_rows(filter_by_period_type(income, period_type)).selectExpr(
        "ticker", "period_date", "net_income", f"{NET_MARGIN} AS net_margin_pct"
    )


def income_overview(income: DataFrame, period_type: str = "annual") -> DataFrame:
    """Report revenue, profits, gross and net margins, and growth rounded to one decimal place."""
    return _with_previous_revenue(income, period_type).selectExpr(
        "ticker",
        "period_date",
        "revenue",
        "gross_profit",
        "net_income",
        f"{GROSS_MARGIN} AS gross_margin_pct",
        f"{NET_MARGIN} AS net_margin_pct",
        f"{growth_percent('revenue', 'prev_revenue', places=1)} AS yoy_growth_pct",
    )


def debt_levels(balance: DataFrame, period_type: str = "annual") -> DataFrame:
    """Report debt, equity and debt-to-equity. Negative equity gives a negative ratio."""
    return _sort_fact_rows(filter_by_period_type(balance, period_type)).selectExpr(
        "ticker",
        "period_date",
        "total_debt",
        "total_equity",
        f"{DEBT_TO_EQUITY} AS debt_to_equity",
    )


def free_cash_flow(cash_flows: DataFrame, period_type: str = "annual") -> DataFrame:
    """Return the three cash-flow measures as reported. Free cash flow is never recomputed."""
    return _sort_fact_rows(filter_by_period_type(cash_flows, period_type)).selectExpr(
        "ticker",
        "period_date",
        "operating_cash_flow",
        "capital_expenditure",
        "free_cash_flow",
    )


def cash_overview(cash_flows: DataFrame, period_type: str = "annual") -> DataFrame:
    """Return operating and free cash flow for the dashboard."""
    return free_cash_flow(cash_flows, period_type).drop("capital_expenditure")


def stock_performance(prices: DataFrame) -> DataFrame:
    """Report the mean, minimum and maximum close per ticker and year (truncated to 1 January)."""
    yearly_stats = prices.groupBy(
        "ticker", *aliased_columns(year="trunc(date, 'year')")
    ).agg(
        *aliased_columns(
            avg_annual_price=mean_price("sum(close)", "count(close)"),
            min_price="min(close)",
            max_price="max(close)",
        )
    )
    return sort_for_report(yearly_stats, "year")


def price_history(prices: DataFrame) -> DataFrame:
    """Return all stored closing prices, including nulls."""
    return _sort_fact_rows(prices, "date").selectExpr("ticker", "date", "close")


def latest_kpi(income: DataFrame) -> DataFrame:
    """Return each company's latest annual revenue, that period's net margin and display labels."""
    with_revenue = filter_company_periods(income).filter("revenue IS NOT NULL")
    latest = last_per_key(
        with_revenue.selectExpr("ticker", "period_date", "revenue", "net_income"),
        key=["ticker"],
        order=["period_date"],
    )
    return latest.selectExpr(
        "ticker", "period_date", "revenue", f"{NET_MARGIN} AS net_margin_pct"
    ).selectExpr(
        "*",
        f"concat('$', string({ratio('revenue', '1000000000')}), 'B') AS revenue_label",
        "concat(string(round(net_margin_pct, 1)), '% net margin') AS margin_label",
    )


def company_cards(
    selected_tickers: DataFrame,
    companies: DataFrame,
    prices: DataFrame,
    income: DataFrame,
    balance: DataFrame,
    cash_flows: DataFrame,
) -> DataFrame:
    """Enrich each selected ticker with its company name, annual financials and latest close.

    Financials come from the latest year with non-null revenue. Missing values are null.
    """
    join_keys = ["ticker", "period_date"]
    earnings = filter_company_periods(income).selectExpr(
        *join_keys,
        "revenue",
        f"{GROSS_MARGIN} AS gross_margin_pct",
        f"{NET_MARGIN} AS net_margin_pct",
        "lag(revenue) OVER (PARTITION BY ticker ORDER BY period_date) AS previous",
    )
    growth_expr = f"{growth_percent('revenue', 'previous', places=1)} AS yoy_growth_pct"
    leverage = filter_company_periods(balance).selectExpr(
        *join_keys, f"{DEBT_TO_EQUITY} AS debt_to_equity"
    )
    latest_year = (
        last_per_key(
            earnings.filter("revenue IS NOT NULL"), ["ticker"], ["period_date"]
        )
        .selectExpr("* EXCEPT (previous)", growth_expr)
        .join(leverage, join_keys, "left")
        .join(
            filter_company_periods(cash_flows).select(*join_keys, "free_cash_flow"),
            join_keys,
            "left",
        )
    )
    latest_close = (
        prices.filter("close IS NOT NULL")
        .groupBy("ticker")
        .agg(*aliased_columns(close_date="max(date)", close="max_by(close, date)"))
    )
    return (
        selected_tickers.join(companies.select("ticker", "name"), "ticker", "left")
        .join(latest_year, "ticker", "left")
        .join(latest_close, "ticker", "left")
    )


def build_chart_series(report: DataFrame, metric: str) -> DataFrame:
    """Return one metric's time series. Nulls are dropped last so that growth accounts for gaps."""
    return report.filter(f"{metric} IS NOT NULL").selectExpr(
        "ticker", "period_date", metric
    )


def _sort_fact_rows(facts: DataFrame, date_column: str = "period_date") -> DataFrame:
    # Any number of null-ticker rows can share a date. Sorting them by id spreads them across
    # partitions to avoid skew. That sort key is null for other rows, so it adds no shuffle cost.
    return facts.orderBy(
        asc_nulls_last("ticker"), date_column, expr("IF(ticker IS NULL, id, NULL)")
    )


def _with_previous_revenue(income: DataFrame, period_type: str) -> DataFrame:
    null_ticker_blocks = BlockSpec(
        f"struct(period_date, {id_block('id')})", where="ticker IS NULL"
    )
    return with_previous(
        filter_by_period_type(income, period_type),
        group=["ticker"],
        order=["period_date", "id"],
        blocks=null_ticker_blocks,
        value="revenue",
        name="prev_revenue",
        sort=True,
    )
