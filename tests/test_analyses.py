"""Test edge cases in the analyses against manually calculated results."""

from datetime import date, timedelta

import pytest

from tests.builders import (
    NEXT_RUN,
    RUN,
    THIRD_RUN,
    price_feed_row,
    company,
    create_dataframe,
    statement_feed_row,
    period_row,
    price_row,
    sorted_values,
    values,
)
from tickerloom.plans import (
    backtest,
    corporate_actions,
    fundamentals,
    near_misses,
    peers,
    prices,
    returns,
    revisions,
    store_quality,
)
from tickerloom.schema import (
    BALANCE,
    CASH_FLOWS,
    COMPANIES,
    INCOME,
    PRICE_FEED,
    PRICES,
    STAGED_FILES,
    STATEMENT_FEED,
)

QUARTER_ENDS = [
    f"{year}-{day}"
    for year in (2023, 2024)
    for day in ("03-31", "06-30", "09-30", "12-31")
]


def quarterly_rows(measure, amounts):
    """Build consecutive quarterly rows for AAA, skipping quarters whose amount is ``...``."""
    return [
        period_row("AAA", period_end, "quarterly", **{measure: amount})
        for period_end, amount in zip(QUARTER_ENDS, amounts)
        if amount is not ...
    ]


def daily_price_rows(ticker, closes):
    return [
        price_row(ticker, date(2024, 1, 1) + timedelta(offset), close)
        for offset, close in enumerate(closes)
    ]


def test_missing_quarter_does_not_shift_yoy_comparison(spark):
    income_df = create_dataframe(
        spark, INCOME, quarterly_rows("revenue", [100, ..., 300, 400, 110, 220])
    )
    growth_df = fundamentals.quarterly_growth(income_df).filter(
        "year(period_date) = 2024"
    )
    assert sorted_values(
        growth_df, "period_date", "qoq_growth_pct", "yoy_growth_pct"
    ) == [
        ("2024-03-31", "-72.50", "10.00"),
        ("2024-06-30", "100.00", None),
    ]


def test_ttm_requires_four_consecutive_quarters(spark):
    income_df = create_dataframe(
        spark, INCOME, quarterly_rows("revenue", [1, 2, ..., 8, 16, 32, 64, None])
    )
    ttm_df = fundamentals.trailing_twelve_months(
        income_df, create_dataframe(spark, CASH_FLOWS, [])
    )
    complete_df = ttm_df.filter("ttm_revenue IS NOT NULL")
    assert values(complete_df, "period_date", "ttm_revenue") == [
        ("2024-09-30", "120.00")
    ]


def test_zero_cash_flow_or_missing_quarter_ends_burn_streak(spark):
    cash_flows_df = create_dataframe(
        spark,
        CASH_FLOWS,
        quarterly_rows("free_cash_flow", [-1, -3, 0, -5, ..., -2, -2, -2]),
    )
    balance_df = create_dataframe(spark, BALANCE, quarterly_rows("cash", [99, 5]))
    assert sorted_values(fundamentals.cash_burn_streaks(cash_flows_df, balance_df)) == [
        ("AAA", "2023-03-31", "2023-06-30", 2, "4.00", "5.00", "2.50"),
        ("AAA", "2024-06-30", "2024-12-31", 3, "6.00", None, None),
    ]


@pytest.mark.parametrize(
    ("tolerance", "diagnosis"), [(2, "volume"), (1, "price_or_cost")]
)
def test_revenue_decline_diagnosis_depends_on_margin_tolerance(
    spark, tolerance, diagnosis
):
    rows = [
        period_row("AAA", "2023-12-31", revenue=200, gross_profit=100),
        period_row("AAA", "2024-12-31", revenue=100, gross_profit=48),
    ]
    result_df = fundamentals.revenue_decline_diagnosis(
        create_dataframe(spark, INCOME, rows), tolerance
    )
    assert values(result_df, "margin_change", "diagnosis") == [("-2.00", diagnosis)]


def test_tied_peers_share_rank_and_margins_use_lower_median(spark):
    financials = {"A": (300, 30), "B": (300, 60), "C": (200, 60), "D": (200, 80)}
    companies_df = create_dataframe(
        spark, COMPANIES, [company(ticker, None) for ticker in financials]
    )
    rows = [
        period_row(
            ticker,
            "2024-12-31",
            revenue=revenue,
            gross_profit=profit,
            net_income=profit,
        )
        for ticker, (revenue, profit) in financials.items()
    ]
    income_df = create_dataframe(spark, INCOME, rows)

    ranking_df = peers.peer_ranking(income_df, companies_df)
    ranks = sorted_values(ranking_df, "ticker", "revenue_rank", "margin_rank")
    margins_df = peers.business_model_margins(income_df, companies_df)

    assert ranks == [("A", 1, 4), ("B", 1, 3), ("C", 3, 2), ("D", 3, 1)]
    assert set(values(margins_df, "gross_margin_pct", "median_margin_pct")) == {
        ("23.00", "20.00")
    }


def test_crossover_treats_equal_moving_averages_as_not_above(spark):
    prices_df = create_dataframe(
        spark, PRICES, daily_price_rows("AAA", [5, 5, 6, 6, 4, 9])
    )
    averages_df = prices.moving_averages(prices_df, short=1, long=2)
    crossings = [
        crossing for _, crossing in sorted_values(averages_df, "date", "crossing")
    ]
    assert crossings == [None, None, "up", "down", None, "up"]


def test_max_drawdown_breaks_ties_by_earliest_date(spark):
    rows = daily_price_rows("AAA", [10, 10, 5, 9, 20, 10]) + daily_price_rows(
        "BBB", [1, 2]
    )
    assert sorted_values(
        prices.max_drawdown(create_dataframe(spark, PRICES, rows))
    ) == [
        ("AAA", "50.00", "2024-01-01", "10.00", "2024-01-03", "5.00", "2024-01-05"),
        ("BBB", "0.00", "2024-01-01", "1.00", "2024-01-01", "1.00", "2024-01-02"),
    ]


def test_beta_is_zero_for_constant_stock_returns_and_null_for_constant_sector_returns(
    spark,
):
    rows = daily_price_rows("MOVES", [10, 11, 13, 9, 17]) + daily_price_rows(
        "STEADY", [81, 108, 144, 192, 256]
    )
    assert sorted_values(
        returns.sector_beta(create_dataframe(spark, PRICES, rows), min_pairs=4)
    ) == [
        ("MOVES", 4, None, None),
        ("STEADY", 4, 0.0, None),
    ]


def test_split_is_applied_once_and_only_to_earlier_dates(spark):
    bars = [
        price_feed_row("AAA", "2024-01-02", 1.0, stock_splits=2.0),
        price_feed_row("AAA", "2024-01-02", 1.0, stock_splits=2.0, run_date=NEXT_RUN),
        price_feed_row("AAA", "2024-01-03", 1.0, stock_splits=5.0),
        price_feed_row("AAA", "2024-01-03", 1.0, stock_splits=0.0, run_date=NEXT_RUN),
        price_feed_row("AAA", "2024-06-03", 1.0, stock_splits=3.0),
    ]
    prices_df = create_dataframe(spark, PRICES, daily_price_rows("AAA", [60, 30, None]))
    adjusted_df = corporate_actions.split_adjusted_prices(
        prices_df, create_dataframe(spark, PRICE_FEED, bars)
    )
    assert sorted_values(adjusted_df, "date", "split_factor", "adjusted_close") == [
        ("2024-01-01", 6.0, 10.0),
        ("2024-01-02", 3.0, 10.0),
        ("2024-01-03", 3.0, None),
    ]


def test_total_return_adjusts_for_splits_and_reinvests_dividends(spark):
    year_end_closes = {"2021-12-31": 1, "2023-12-29": 100, "2024-12-30": 55}
    prices_df = create_dataframe(
        spark,
        PRICES,
        [
            price_row("AAA", trade_date, close)
            for trade_date, close in year_end_closes.items()
        ],
    )
    bars = [
        price_feed_row("AAA", "2023-12-29", 50.0, dividends=25.0),
        price_feed_row("AAA", "2024-03-01", 100.0, dividends=10.0),
        price_feed_row("AAA", "2024-03-01", 50.0, dividends=5.0, run_date=NEXT_RUN),
        price_feed_row("AAA", "2024-12-30", 55.0, stock_splits=2.0),
        price_feed_row("AAA", "2024-12-31", 11.0, stock_splits=5.0),
    ]
    (annual_returns,) = corporate_actions.total_returns(
        prices_df, create_dataframe(spark, PRICE_FEED, bars)
    ).collect()
    assert annual_returns.calendar_year == 2024
    assert (annual_returns.price_return, annual_returns.total_return) == pytest.approx(
        (0.1, 0.21)
    )


def test_total_return_includes_dividend_missing_close_and_is_null_for_uncovered_year(
    spark,
):
    closes = {"2022-12-30": 100, "2023-12-29": 100, "2024-03-01": 100}
    price_rows = [
        price_row(ticker, trade_date, close)
        for ticker in ("AAA", "BBB")
        for trade_date, close in closes.items()
    ]
    price_rows += [
        price_row("AAA", "2024-12-30", 100),
        price_row("BBB", "2024-12-30", 50),
    ]
    bars = [
        price_feed_row("AAA", "2024-03-01", float("nan"), dividends=10.0),
        price_feed_row("BBB", "2024-03-04", None, dividends=5.0),
        price_feed_row("BBB", "2024-06-03", 50.0, stock_splits=2.0),
    ]
    feed_df = create_dataframe(spark, PRICE_FEED, bars)
    returns_df = corporate_actions.total_returns(
        create_dataframe(spark, PRICES, price_rows), feed_df
    )
    assert sorted_values(
        returns_df, "ticker", "calendar_year", "total_return", "feed_coverage"
    ) == [
        ("AAA", 2023, None, 0),
        ("AAA", 2024, pytest.approx(0.1), 0.5),
        ("BBB", 2023, None, 0),
        ("BBB", 2024, pytest.approx(0.1), 0),
    ]


def test_backtest_respects_publication_lag_and_adjusts_for_splits(spark):
    income_rows = [
        period_row("LOW", "2023-12-31", revenue=100, gross_profit=10),
        period_row("LOW", "2024-12-31", revenue=100, gross_profit=90),
        period_row("HIGH", "2023-12-31", revenue=100, gross_profit=50),
    ]
    price_rows = [
        price_row("LOW", trade_date, close)
        for trade_date, close in (("2025-02-28", 10), ("2025-03-31", 11))
    ]
    price_rows += [
        price_row("HIGH", f"2025-0{month}-15", close)
        for month, close in ((2, 8), (3, 6), (4, 3))
    ]
    split_rows = [
        price_feed_row("HIGH", split_date, 1.0, stock_splits=2.0)
        for split_date in ("2025-02-15", "2025-03-15")
    ]
    portfolios_df = backtest.margin_backtest(
        create_dataframe(spark, PRICES, price_rows),
        create_dataframe(spark, INCOME, income_rows),
        create_dataframe(spark, PRICE_FEED, split_rows),
    )
    assert sorted_values(portfolios_df, "month_start", "quintile", "index_level") == [
        ("2025-03-01", 1, pytest.approx(110)),
        ("2025-03-01", 3, pytest.approx(150)),
        ("2025-04-01", 1, pytest.approx(55)),
        ("2025-04-01", 3, pytest.approx(150)),
    ]


def test_implied_quarter_requires_three_quarters_aligned_to_fiscal_year(spark):
    rows = [
        period_row("AAA", "2024-05-31", revenue=100, net_income=10, ebitda=10),
        period_row(
            "AAA", "2023-08-31", "quarterly", revenue=10, net_income=1, ebitda=1
        ),
        period_row(
            "AAA", "2023-11-28", "quarterly", revenue=20, net_income=1, ebitda=1
        ),
        period_row("AAA", "2024-01-31", "quarterly", net_income=1),
        period_row("AAA", "2024-05-31", "quarterly", revenue=40),
    ]
    income_df = create_dataframe(spark, INCOME, rows)
    implied_df = fundamentals.implied_quarters(
        income_df, create_dataframe(spark, CASH_FLOWS, [])
    )
    assert values(implied_df) == [
        ("AAA", "2024-05-31", "revenue", "2024-02-29", "30.00")
    ]


def test_misspelled_ticker_is_matched_only_when_unambiguous(spark):
    bars = [
        price_feed_row(ticker, "2025-01-02", 1.0)
        for ticker in ("AAA", "aaa ", "bbb", "ZZZ")
    ]
    misspelled_df = near_misses.misspelled_tickers(
        create_dataframe(spark, PRICE_FEED, bars),
        create_dataframe(spark, STATEMENT_FEED, []),
        create_dataframe(spark, STAGED_FILES, []),
        create_dataframe(spark, COMPANIES, map(company, ["AAA", "BBB", "Bbb"])),
    )
    assert sorted_values(
        misspelled_df, "ticker", "meant_ticker", "candidate_count"
    ) == [
        ("aaa ", "AAA", 1),
        ("bbb", None, 2),
    ]


def test_label_variant_is_reported_unless_exact_label_has_value_in_same_or_later_run(
    spark,
):
    statement_rows = [
        statement_feed_row(
            "AAA",
            "total revenue\t",
            {"2023-12-31": 1.0, "2024-12-31": 2.0, "2025-12-31": 3.0},
        ),
        statement_feed_row(
            "AAA", "Total Revenue", {"2023-12-31": 4.0, "2024-12-31": None}
        ),
        statement_feed_row(
            "AAA", "Total Revenue", {"2025-12-31": 5.0}, run_date=NEXT_RUN
        ),
    ]
    mislabelled_df = near_misses.mislabelled_figures(
        create_dataframe(spark, STATEMENT_FEED, statement_rows)
    )
    assert values(mislabelled_df, "period_date", "measure", "amount") == [
        ("2024-12-31", "revenue", "2.00")
    ]


def test_price_gaps_ignore_weekends(spark):
    price_rows = [
        price_row("AAA", trade_date, None)
        for trade_date in ("2024-01-04", "2024-01-09", "2024-01-15")
    ]
    feed_closes = {
        "2024-01-10": 1.0,
        "2024-01-11": float("nan"),
        "2024-01-13": 1.0,
        "2024-01-15": 1.0,
    }
    feed_df = create_dataframe(
        spark,
        PRICE_FEED,
        [
            price_feed_row("AAA", trade_date, close)
            for trade_date, close in feed_closes.items()
        ]
        * 2,
    )
    gaps_df = store_quality.price_gaps(
        create_dataframe(spark, PRICES, price_rows), feed_df
    )
    assert values(gaps_df) == [("AAA", "2024-01-09", "2024-01-15", 3, 1)]


def test_figure_history_supports_point_in_time_queries(spark):
    amounts_by_run_date = {THIRD_RUN: 100.0, RUN: 100.0, NEXT_RUN: 120.0}
    statement_rows = [
        statement_feed_row(
            "AAA", "Total Revenue", {"2025-12-31": amount}, run_date=run_date
        )
        for run_date, amount in amounts_by_run_date.items()
    ]
    history_df = revisions.figure_history(
        create_dataframe(spark, STATEMENT_FEED, statement_rows)
    )

    def get_values_as_of(as_of_date):
        return values(
            revisions.get_figures_as_of(history_df, as_of_date), "version_no", "amount"
        )

    assert get_values_as_of(RUN - timedelta(1)) == []
    assert get_values_as_of(NEXT_RUN) == [(2, "120.00")]
    assert get_values_as_of(date(2030, 1, 1)) == [(3, "100.00")]
