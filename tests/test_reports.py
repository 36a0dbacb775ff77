"""Tests for the reports against manually calculated results."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    create_dataframe,
    period_row,
    price_row,
    sorted_values,
    values,
)
from tickerloom.jobs import adhoc, publish
from tickerloom.plans import reports
from tickerloom.queries.catalog import QUERIES
from tickerloom.schema import (
    BALANCE,
    CASH_FLOWS,
    INCOME,
    LOADED_TABLES,
    PRICES,
    STORED_TABLES,
)
from tickerloom.sources.store import Store
from tickerloom.sources.tables import read_tables


@pytest.fixture(scope="module")
def income(spark):
    def annual_row(ticker, year, revenue, gross_profit, net_income):
        amounts = {
            "revenue": revenue,
            "gross_profit": gross_profit,
            "net_income": net_income,
        }
        return period_row(ticker, f"{year}-12-31", **amounts)

    rows = [
        annual_row("AAA", 2020, 20000, 8000, 201),
        annual_row("AAA", 2021, 22469, 9000, -500),
        period_row("AAA", "2021-06-30", "quarterly", revenue=5000),
        annual_row("AAA", 2023, 0, 0, -10),
        annual_row("AAA", 2024, 100, 40, None),
        annual_row("BBB", 2021, 1_000_000_000, None, 10_049_996),
        annual_row("BBB", 2022, None, None, 5),
        annual_row("BBB", 2023, 2_400_000_000, 1_104_000_000, -24_120_000),
        annual_row("BBB", 2024, 1_245_000_000, 585_150_000, 80_302_500),
        annual_row("BBB", 2025, None, None, None),
        annual_row("CCC", 2024, None, None, None),
        annual_row("DDD", 2024, -4_000_000, None, 1_000),
        annual_row(None, 2024, 10, None, None),
        annual_row(None, 2024, 30, None, None),
    ]
    return create_dataframe(spark, INCOME, reversed(rows))


def is_in_report_order(rows):
    sort_keys = [(ticker is None, ticker or "", time) for ticker, time, *_ in rows]
    return sort_keys == sorted(sort_keys)


def test_growth_uses_previous_row_even_if_revenue_is_null_or_zero(income):
    assert values(
        reports.revenue_trends(income), "ticker", "prev_revenue", "yoy_growth_pct"
    ) == [
        ("AAA", None, None),
        ("AAA", "20000.00", "12.35"),
        ("AAA", "22469.00", "-100.00"),
        ("AAA", "0.00", None),
        ("BBB", None, None),
        ("BBB", "1000000000.00", None),
        ("BBB", None, None),
        ("BBB", "2400000000.00", "-48.13"),
        ("BBB", "1245000000.00", None),
        ("CCC", None, None),
        ("DDD", None, None),
        (None, None, None),
        (None, "10.00", "200.00"),
    ]


def test_income_overview_rounds_each_metric_from_exact_ratio(income):
    overview_df = reports.income_overview(income).filter(
        "revenue > 0 AND ticker IS NOT NULL"
    )
    assert values(
        overview_df, "yoy_growth_pct", "gross_margin_pct", "net_margin_pct"
    ) == [
        (None, "40.00", "1.01"),
        ("12.3", "40.06", "-2.23"),
        (None, "40.00", None),
        (None, None, "1.00"),
        (None, "46.00", "-1.01"),
        ("-48.1", "47.00", "6.45"),
    ]


def test_chart_series_drops_nulls_after_computing_growth(income):
    series_df = reports.build_chart_series(
        reports.income_overview(income), "yoy_growth_pct"
    )
    assert values(series_df.filter("ticker = 'BBB'")) == [
        ("BBB", "2024-12-31", "-48.1")
    ]


def test_revenue_growth_supports_quarterly_periods(income):
    assert values(reports.revenue_growth(income, "quarterly")) == [
        ("AAA", "2021-06-30", "5000.00", None)
    ]


def test_latest_kpi_uses_latest_row_with_revenue(income):
    kpi_df = reports.latest_kpi(income)
    assert sorted_values(
        kpi_df, "ticker", "period_date", "revenue_label", "margin_label"
    ) == [
        ("AAA", "2024-12-31", "$0.00B", None),
        ("BBB", "2024-12-31", "$1.25B", "6.5% net margin"),
        ("DDD", "2024-12-31", "$0.00B", "0.0% net margin"),
    ]


def test_stock_performance_ignores_null_closes_but_keeps_all_null_years(spark):
    rows = [
        price_row("AAA", "2023-01-02", "10.00"),
        price_row("AAA", "2023-12-29", "10.01", low=1, high=99),
        price_row("AAA", "2024-01-02", "12.34"),
        price_row("AAA", "2024-01-03", None),
        price_row("BBB", "2024-01-02", None),
    ]
    assert values(reports.stock_performance(create_dataframe(spark, PRICES, rows))) == [
        ("AAA", "2023-01-01", "10.01", "10.00", "10.01"),
        ("AAA", "2024-01-01", "12.34", "12.34", "12.34"),
        ("BBB", "2024-01-01", None, None, None),
    ]


def test_debt_to_equity_allows_negative_equity(spark):
    rows = [
        period_row("AAA", f"{2020 + n}-12-31", total_debt=debt, total_equity=equity)
        for n, (debt, equity) in enumerate(
            [(201, 200), (500, -250), (500, 0), (None, 100)]
        )
    ]
    ratios = values(
        reports.debt_levels(create_dataframe(spark, BALANCE, rows)), "debt_to_equity"
    )
    assert ratios == [("1.01",), ("-2.00",), (None,), (None,)]


def test_free_cash_flow_uses_reported_value(spark):
    row = period_row(
        "AAA",
        "2024-12-31",
        operating_cash_flow=100,
        capital_expenditure=-30,
        free_cash_flow=65,
    )
    report_df = reports.free_cash_flow(create_dataframe(spark, CASH_FLOWS, [row]))
    assert values(report_df, "free_cash_flow") == [("65.00",)]


@pytest.mark.parametrize("name", [*publish.REPORTS, "income_overview", "price_history"])
def test_reports_are_sorted_with_null_tickers_last(spark, messy_dir, name):
    assert is_in_report_order(QUERIES[name](spark, messy_dir).collect())


def test_published_files_are_in_report_order(spark, large_sample_dir, tmp_path):
    output_store = Store(spark, str(tmp_path))
    tables = read_tables(spark, large_sample_dir, *LOADED_TABLES)
    publish.publish_reports(output_store, *tables)
    publish.publish_dashboard(output_store, *tables)

    for name in [*publish.REPORTS, *map(publish.chart_table, publish.CHARTS)]:
        (folder,) = output_store[name].folders
        part_files = sorted(Path(urlparse(folder).path).glob("part-*"))
        rows = [
            row.values()
            for path in part_files
            for row in pq.read_table(path).to_pylist()
        ]
        assert rows and is_in_report_order(rows), name
    assert (
        output_store[publish.CARDS].read().count()
        == reports.latest_kpi(tables[1]).count()
    )


def test_republishing_replaces_previous_snapshot(spark, messy_dir, tmp_path):
    output_store = Store(spark, str(tmp_path))
    tables = read_tables(spark, messy_dir, *LOADED_TABLES)
    publish.publish_reports(output_store, *tables)
    first_snapshot_df = publish.read_report_metrics(output_store)
    publish.publish_reports(output_store, *tables)
    assert (
        publish.read_report_metrics(output_store).count() == first_snapshot_df.count()
    )


def test_run_sql_exposes_all_tables_and_binds_parameters(spark, messy_dir):
    query = " UNION ".join(
        f"SELECT '{table.name}' FROM {table.name} WHERE ticker = :ticker"
        for table in STORED_TABLES
    )
    assert adhoc.run_sql(spark, messy_dir, query, {"ticker": "NA"}).count() == len(
        STORED_TABLES
    )
