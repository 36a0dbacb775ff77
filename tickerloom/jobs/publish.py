"""Publish reports and dashboard data as tables in an output store.

Each table is replaced atomically, so readers see either the previous or the new version.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from tickerloom.functions.numbers import as_wide_decimal
from tickerloom.functions.sql import literal, aliased_columns
from tickerloom.operators.keyed import union_all
from tickerloom.plans import reports
from tickerloom.session import ScratchSpace, run_concurrently
from tickerloom.sources.store import Store

REPORTS = (
    "revenue_trends",
    "profitability",
    "stock_performance",
    "debt_levels",
    "free_cash_flow",
)

# Maps each annual statement chart to the base table that contains its column.
STATEMENT_CHARTS = {
    "revenue": "income_overview",
    "yoy_growth_pct": "income_overview",
    "net_income": "income_overview",
    "net_margin_pct": "income_overview",
    "gross_margin_pct": "income_overview",
    "debt_to_equity": "leverage",
    "free_cash_flow": "cash_overview",
}
CHARTS = (*STATEMENT_CHARTS, "close")
CARDS = "cards"
COMPANY_CARDS = "company_cards"
UNREPORTED_TICKERS = "unreported_tickers"


def publish_reports(
    output: Store,
    prices_df: DataFrame,
    income_df: DataFrame,
    balance_df: DataFrame,
    cash_flows_df: DataFrame,
) -> None:
    """Write the five standard reports, each with its own schema and sort order."""
    _publish(
        output,
        {
            "revenue_trends": reports.revenue_growth(income_df),
            "profitability": reports.profitability(income_df),
            "stock_performance": reports.stock_performance(prices_df),
            "debt_levels": reports.debt_levels(balance_df),
            "free_cash_flow": reports.free_cash_flow(cash_flows_df),
        },
    )


def publish_selected_companies(
    output: Store,
    tickers: DataFrame | Sequence[str],
    companies_df: DataFrame,
    prices_df: DataFrame,
    income_df: DataFrame,
    balance_df: DataFrame,
    cash_flows_df: DataFrame,
) -> None:
    """Write the five standard reports and ``COMPANY_CARDS`` for the selected companies.

    ``tickers`` is a list, or a DataFrame with ``ticker`` and ``entry_id`` columns. Cards are
    ordered by each ticker's first occurrence. ``UNREPORTED_TICKERS`` lists tickers that are
    unknown or have no annual revenue.
    """
    entries_df = tickers
    if not isinstance(tickers, DataFrame):
        arrow_table = pa.table(
            {"ticker": list(tickers), "entry_id": range(1, len(tickers) + 1)}
        )
        entries_df = output.spark.createDataFrame(
            arrow_table, "ticker string, entry_id bigint"
        )
    by_ticker = entries_df.filter("ticker IS NOT NULL").groupBy("ticker")
    with ScratchSpace(output.spark) as scratch:
        tickers_df = scratch.materialize(
            by_ticker.agg(*aliased_columns(entry_id="min(entry_id)")), "chosen-tickers"
        )
        ticker_filter = (
            tickers_df
            if isinstance(tickers, DataFrame)
            else [t for t in tickers if t is not None]
        )
        selected_companies_df, *fact_dfs = (
            reports.filter_by_tickers(df, ticker_filter)
            for df in (companies_df, prices_df, income_df, balance_df, cash_flows_df)
        )
        publish_reports(output, *fact_dfs)
        cards_df = scratch.materialize(
            reports.company_cards(tickers_df, selected_companies_df, *fact_dfs), "cards"
        )
        problem_expr = "IF(name IS NULL, 'unknown', 'no_annual_revenue') AS problem"
        unreported_df = cards_df.filter("name IS NULL OR revenue IS NULL").selectExpr(
            "ticker", problem_expr
        )
        _publish(
            output,
            {
                COMPANY_CARDS: cards_df.orderBy("entry_id"),
                UNREPORTED_TICKERS: unreported_df,
            },
        )


def read_report_metrics(output: Store) -> DataFrame:
    """Read the published reports in long format: one row per report row and metric."""

    def unpivot_report(report: str) -> DataFrame:
        _, date_column, *metrics = output[report].columns
        stack_args = ", ".join(
            f"{literal(metric)}, {as_wide_decimal(metric)}" for metric in metrics
        )
        report_df = output[report].read()
        return report_df.selectExpr(
            f"{literal(report)} AS report",
            "ticker",
            f"{date_column} AS period_date",
            f"stack({len(metrics)}, {stack_args}) AS (metric, amount)",
        )

    return union_all(map(unpivot_report, REPORTS))


def chart_table(chart: str) -> str:
    """Return the name of the table that holds a chart's series."""
    return f"chart_{chart}"


def publish_dashboard(
    output: Store,
    prices_df: DataFrame,
    income_df: DataFrame,
    balance_df: DataFrame,
    cash_flows_df: DataFrame,
) -> None:
    """Write the four base tables, the eight chart series and the KPI cards."""
    # Each base table is sorted once; its chart series only filter it, which preserves the order.
    base_tables = {
        "income_overview": reports.income_overview(income_df).persist(),
        "leverage": reports.debt_levels(balance_df).persist(),
        "cash_overview": reports.cash_overview(cash_flows_df).persist(),
    }
    chart_series = {
        chart_table(chart): reports.build_chart_series(base_tables[base_name], chart)
        for chart, base_name in STATEMENT_CHARTS.items()
    }
    other_tables = {
        "price_history": reports.price_history(prices_df),
        CARDS: reports.latest_kpi(income_df),
    }
    try:
        _publish(output, other_tables | base_tables | chart_series)
    finally:
        for base_df in base_tables.values():
            base_df.unpersist()

    # The price chart shows the full history, by far the largest table, so reuse its data files.
    history = output["price_history"]
    chart = output[chart_table("close")]
    chart.commit(history.folders, history.columns, replacing=chart.version)


def read_chart_points(output: Store) -> DataFrame:
    """Union all published chart series into one DataFrame."""
    return union_all(
        output[chart_table(chart)]
        .read()
        .toDF("ticker", "point_date", "amount")
        .selectExpr(
            f"{literal(chart)} AS chart",
            "ticker",
            "point_date",
            f"{as_wide_decimal('amount')} AS amount",
        )
        for chart in CHARTS
    )


def _publish(output: Store, tables: Mapping[str, DataFrame]) -> None:
    run_concurrently(
        output.spark, lambda name: output[name].replace(tables[name]), tables
    )
