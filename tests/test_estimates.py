"""Tests that sketch-based estimates match the exact results within their error bounds."""

import math

import pytest

from tests.comparison import query_duckdb
from tickerloom.queries import duckdb_terms as duck
from tickerloom.queries import fundamentals, market, quality


@pytest.fixture(params=["large_sample_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(estimates, probabilities, sorted_samples, rank_error):
    count = len(sorted_samples)
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        min_rank = max(math.floor((probability - rank_error) * count), 1)
        max_rank = min(math.ceil((probability + rank_error) * count) + 1, count)
        assert sorted_samples[min_rank - 1] <= estimate <= sorted_samples[max_rank - 1]


def test_distinct_feed_keys(spark, data_dir):
    exact = query_duckdb(
        f"""WITH {duck.BARS_CTE}
        SELECT run_date, (SELECT count(*) FROM price_feed f WHERE f.run_date = b.run_date),
            count(DISTINCT ticker), count(DISTINCT (ticker, date)),
            (SELECT count(DISTINCT (ticker, date)) FROM bars e WHERE e.run_date <= b.run_date)
        FROM bars b GROUP BY run_date ORDER BY run_date""",
        data_dir,
    )
    estimated = sorted(quality.approx_feed_keys(spark, data_dir).collect())
    for estimate, expected in zip(estimated, exact, strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_return_quantiles(spark, data_dir):
    sql = f"""WITH {duck.RETURNS_CTE}
        SELECT year(date), list(daily_return ORDER BY daily_return) FROM returns GROUP BY ALL"""
    exact = dict(query_duckdb(sql, data_dir))
    estimated = market.approx_return_quantiles(spark, data_dir).collect()
    assert len(estimated) == len(exact)
    for year, count, *estimates in estimated:
        assert count == len(exact[year])
        assert_quantiles(estimates, [0.01, 0.05, 0.5, 0.95, 0.99], exact[year], 0.002)


def test_ratio_bands(spark, data_dir):
    sql = f"""
        SELECT (business_model, year(period_date), metric), list(value ORDER BY value)
        FROM (
            SELECT ticker, period_date, unnest(['gross_margin_pct', 'net_margin_pct']) AS metric,
                unnest([{duck.GROSS_MARGIN}, {duck.NET_MARGIN}]) AS value
            FROM income_statements WHERE {duck.IS_ANNUAL}
            UNION ALL
            SELECT ticker, period_date, 'debt_to_equity', {duck.DEBT_TO_EQUITY}
            FROM balance_sheets WHERE {duck.IS_ANNUAL})
        JOIN companies USING (ticker) WHERE value IS NOT NULL GROUP BY ALL"""
    exact = dict(query_duckdb(sql, data_dir))
    estimated = fundamentals.approx_ratio_bands(spark, data_dir).collect()
    assert len(estimated) == len(exact)
    for row in estimated:
        assert row.value_count == len(exact[row[:3]])
        assert_quantiles(row[4:], [0.25, 0.5, 0.75], exact[row[:3]], 0.01)
