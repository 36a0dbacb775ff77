"""Tests that compare each query with its reference SQL statement."""

import re
from pathlib import Path

import pytest

from tests.comparison import assert_matches_sql
from tickerloom.queries.catalog import QUERIES, duckdb_statement

WITH_SQL = [name for name in QUERIES if duckdb_statement(name)]
WITHOUT_SQL = [name for name in QUERIES if name not in WITH_SQL]

# One example of each kind of job whose control flow depends on the input data.
DATA_DRIVEN = [
    "collect_all",
    "weekly_refresh",
    "init_store",
    "load_restart",
    "withdraw_run",
    "chosen_companies_report",
    "load_with_quarantine",
    "business_model_margins",
    "frequent_feed_tickers",
    "stream_price_ingest",
    "stream_run_progress",
]


@pytest.mark.parametrize(
    "rows", ["(1), (NULL)", "(1), (1), (1), (NULL)", "(1), (1), (2)"]
)
def test_comparison_detects_missing_duplicate_or_changed_rows(spark, empty_dir, rows):
    sql = "SELECT * FROM (VALUES {}) AS numbers(n)"
    result_df = spark.sql(sql.format("(1), (1), (NULL)"))
    assert_matches_sql(result_df, sql.format("(NULL), (1), (1)"), empty_dir)
    with pytest.raises(AssertionError):
        assert_matches_sql(result_df, sql.format(rows), empty_dir)


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, sample_dir), duckdb_statement(name), sample_dir
    )


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_messy_data(spark, messy_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, messy_dir), duckdb_statement(name), messy_dir
    )


@pytest.mark.parametrize("name", DATA_DRIVEN)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, empty_dir), duckdb_statement(name), empty_dir
    )


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_models_and_estimates_return_no_rows_on_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


def test_every_query_is_documented():
    docs_text = (Path(__file__).parent.parent / "docs" / "queries.md").read_text()
    assert re.findall(r"^\| `(\w+)` \|", docs_text, re.MULTILINE) == list(QUERIES)
