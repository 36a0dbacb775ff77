"""Tests that physical plans scale to large datasets."""

import re

import pytest

from tests.builders import create_dataframe
from tickerloom.jobs.offers import read_pending_candidates
from tickerloom.plans.corporate_actions import total_returns
from tickerloom.queries.catalog import QUERIES
from tickerloom.schema import LOADED_TABLES, PRICE_FEED, STAGED_FILES
from tickerloom.session import ScratchSpace
from tickerloom.sources.tables import read_table

# Maximum number of shuffles per query when no table is small enough to broadcast.
EXPECTED_SHUFFLES = {
    "route_files": 0,
    "implausible_facts": 0,
    "profitability": 1,
    "price_history": 1,
    "latest_kpi": 1,
    "quarterly_growth": 1,
    "trailing_twelve_months": 1,
    "revenue_decline_diagnosis": 1,
    "multi_year_summary": 1,
    "monthly_price_bars": 1,
    "moving_averages": 1,
    "max_drawdown": 1,
    "prices_with_fundamentals": 1,
    "fiscal_year_price_change": 1,
    "return_volatility": 1,
    "weighted_volatility": 1,
    "header_drift": 1,
    "revenue_trend_fit": 1,
    "stock_performance": 2,
    "dedupe_first_wins": 2,
    "price_gaps": 2,
    "quarterly_annual_reconciliation": 2,
    "revenue_trends": 3,
}


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(name, **options):
        QUERIES[name](spark, sample_dir, **options).explain()
        return capsys.readouterr().out

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield explain
    for key in settings:
        spark.conf.unset(key)


@pytest.mark.parametrize(("name", "limit"), EXPECTED_SHUFFLES.items())
def test_shuffle_count_is_within_limit(plan_of, name, limit):
    assert len(re.findall(r"\bExchange ", plan_of(name))) <= limit


@pytest.mark.parametrize(
    "name",
    [
        *EXPECTED_SHUFFLES,
        "transpose_statements",
        "missing_feeds",
        "orphan_tickers",
        "constraint_violations",
        "load_audit",
        "company_fundamentals",
        "business_model_margins",
        "business_model_index",
        "peer_ranking",
        "split_adjusted_prices",
    ],
)
def test_plan_has_no_broadcast_cartesian_python_or_single_partition_nodes(
    plan_of, name
):
    assert not re.search("Broadcast|Cartesian|Python|SinglePartition", plan_of(name))


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("return_volatility")
    assert re.search(r"PushedFilters: \[[^]]*GreaterThan\(close,0.00\)", plan)
    assert "ReadSchema: struct<ticker:string,date:date,close:decimal(10,2)>" in plan
    assert "EqualTo(period_type,annual)" in plan_of("revenue_trends")
    assert "ebitda" not in plan_of("income_overview")
    assert "body" not in plan_of("route_files")


@pytest.mark.parametrize("name", ["latest_kpi", "price_history", "series_growth"])
def test_ticker_filter_is_pushed_down(plan_of, name):
    assert "In(ticker, [AAA,BBB])" in plan_of(name, tickers=["AAA", "BBB"])


def test_staged_files_are_parsed_without_shuffle(spark, sample_dir, store, capsys):
    files_df = read_table(spark, sample_dir, STAGED_FILES)
    read_pending_candidates(
        store, files_df, LOADED_TABLES, ScratchSpace(spark)
    ).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_staged_rows_are_never_shuffled_by_ticker_alone(plan_of):
    assert not re.search(
        r"hashpartitioning\(ticker#\d+, \d+\)", plan_of("constraint_violations")
    )


@pytest.mark.parametrize("days", [10**7, 10**8])
def test_total_returns_partition_count_scales_with_input_size(spark, capsys, days):
    prices_df = spark.range(days).selectExpr(
        "string(id div 1000) AS ticker",
        "date_from_unix_date(int(id % 1000)) AS date",
        "CAST(1 AS decimal(10,2)) AS close",
    )
    total_returns(prices_df, create_dataframe(spark, PRICE_FEED, [])).explain()
    (num_partitions,) = re.findall(
        r"hashpartitioning\(ticker#\d+, (\d+)\)", capsys.readouterr().out
    )
    assert days / int(num_partitions) < 10**6
