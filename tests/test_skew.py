"""Data skew tests: check in Spark's event log that no task receives all rows of a hot key.

A third of every table has the same key: a single response in the feeds (with all price bars on one
day), a single ticker in the staged files, and the null ticker in the store. The jobs run in a
separate process with broadcasting disabled and Spark's size thresholds scaled down to fit the data.
"""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.comparison import assert_matches_sql, connect_duckdb
from tests.event_log import collect_task_metrics
from tickerloom.queries.catalog import QUERIES, duckdb_statement
from tickerloom.schema import (
    ALL_TABLES,
    FACT_TABLES,
    PRICE_FEED,
    STAGED_FILES,
    STATEMENT_FEED,
)
from tickerloom.sources.tables import read_table

CHECKED_QUERIES = [
    "collect_all",
    "transpose_statements",
    "constraint_violations",
    "dedupe_first_wins",
    "price_revisions",
    "price_gaps",
    "price_history",
    "split_adjusted_prices",
]
# A deliberately skewed plan, used to verify that the measurement detects skew.
WINDOW_BY_TICKER = "window by ticker"

MAX_SHARE = 0.25
SMALL_STAGE_ROWS = 10_000

SETTINGS = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.files.maxPartitionBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "40k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "40k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
}


def write_skewed_copy(data_dir: str, output_dir: Path) -> None:
    hot_ticker = "(SELECT min(ticker) FROM companies)"

    def build_skew_sql(id_col: str, **overrides: str) -> str:
        hot_key = {
            "ticker": hot_ticker,
            "run_date": "DATE '2026-04-01'",
            "fetch_id": "0",
            **overrides,
        }
        return ", ".join(
            f"if({id_col} % 3 = 0, {hot_key[name]}, {name}) AS {name}"
            for name in hot_key
        )

    skewed_body = f"replace(body, split_part(file_name, '_', 1), {hot_ticker})"
    replacements = {
        PRICE_FEED: build_skew_sql(
            "bar_id", bar_time="TIMESTAMPTZ '2025-06-02 12:00:00+00'"
        ),
        STATEMENT_FEED: build_skew_sql("line_id"),
        STAGED_FILES: f"if(file_id % 3 = 0, {skewed_body}, body) AS body",
        **dict.fromkeys(FACT_TABLES, "if(id % 3 = 0, NULL, ticker) AS ticker"),
    }
    with connect_duckdb(data_dir) as connection:
        for table in ALL_TABLES:
            columns = (
                f"* REPLACE ({replacements[table]})" if table in replacements else "*"
            )
            connection.execute(
                f"COPY (SELECT {columns} FROM {table.name}) "
                f"TO '{output_dir / table.name}.parquet' (ROW_GROUP_SIZE 2048)"
            )


def run_query(name: str, data_dir: str, spark: SparkSession) -> None:
    if name == WINDOW_BY_TICKER:
        feed_df = read_table(spark, data_dir, PRICE_FEED)
        feed_df.selectExpr("max(bar_id) OVER (PARTITION BY ticker)").toArrow()
    else:
        assert_matches_sql(
            QUERIES[name](spark, data_dir), duckdb_statement(name), data_dir
        )


@pytest.fixture(scope="module")
def busiest_share(large_sample_dir, tmp_path_factory) -> dict[str, float]:
    """Return, per query, the maximum share of a large stage's shuffle records read by one task."""
    skewed_dir = tmp_path_factory.mktemp("skewed")
    # Use the large sample: with few tickers, several hashed to one task would look like a hot key.
    write_skewed_copy(large_sample_dir, skewed_dir)
    jobs = {
        name: partial(run_query, name, str(skewed_dir))
        for name in [*CHECKED_QUERIES, WINDOW_BY_TICKER]
    }

    def compute_max_share(stages: list[list[dict]]) -> float:
        records_read = (
            [t["Shuffle Read Metrics"]["Total Records Read"] for t in s] for s in stages
        )
        return max(
            max(counts) / sum(counts)
            for counts in records_read
            if sum(counts) > SMALL_STAGE_ROWS
        )

    return {
        name: compute_max_share(stages)
        for name, stages in collect_task_metrics(jobs, SETTINGS, skewed_dir).items()
    }


@pytest.mark.parametrize("name", CHECKED_QUERIES)
def test_hot_keys_are_distributed_across_tasks(busiest_share, name):
    assert busiest_share[name] < MAX_SHARE


def test_window_by_ticker_exceeds_skew_threshold(busiest_share):
    assert busiest_share[WINDOW_BY_TICKER] > MAX_SHARE
