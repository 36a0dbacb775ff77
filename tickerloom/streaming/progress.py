"""Monitor the price and statement feeds and report each run's coverage of tracked tickers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickerloom.functions.numbers import percent
from tickerloom.functions.sql import literal, aliased_columns
from tickerloom.operators.keyed import union_all
from tickerloom.plans.feeds import STATEMENT_DATASET
from tickerloom.schema import COMPANIES, PRICE_FEED, PRICES, STATEMENT_FEED
from tickerloom.sources.store import Store
from tickerloom.streaming.runner import MicroBatch, read_landing_stream, start

RUN_PROGRESS = "run_progress"

_RUN_KEY = ("run_date", "dataset")
_DISTINCT_COLUMNS = ("row_id", "fetch_id", "ticker")
_COUNT_COLUMNS = ("row_count", "response_count", "tracked_tickers", "other_tickers")


def start_run_progress(
    store: Store,
    price_landing_dir: str,
    statement_landing_dir: str,
    *,
    every: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Start a stream that counts distinct rows, responses and tickers per run and dataset.

    Counts are exact. Spark's state store tracks the values seen in each run, so a batch increments
    the counts without rescanning earlier input. A ticker is classified as tracked or untracked
    when it first appears in a run.
    """

    def process_batch(batch: MicroBatch) -> None:
        table = store[RUN_PROGRESS]
        companies = store[COMPANIES].read()
        previous_totals = [table.read().drop("coverage_pct")] if table.exists else []
        totals = (
            union_all(
                [
                    *previous_totals,
                    _compute_count_increments(batch.hold(batch.rows), companies),
                ]
            )
            .groupBy(*_RUN_KEY)
            .agg(
                *aliased_columns(
                    **{name: f"coalesce(sum({name}), 0)" for name in _COUNT_COLUMNS}
                )
            )
            .withColumn("company_count", companies.selectExpr("count(*)").scalar())
        )
        coverage_expr = f"{percent('tracked_tickers', 'company_count')} AS coverage_pct"
        batch.replace(
            table, totals.selectExpr(*_RUN_KEY, *_COUNT_COLUMNS, coverage_expr)
        )

    bars = read_landing_stream(
        store.spark, price_landing_dir, PRICE_FEED, max_files
    ).selectExpr(
        "run_date",
        f"{literal(PRICES.kind)} AS dataset",
        "ticker",
        "fetch_id",
        "bar_id AS row_id",
    )
    lines = read_landing_stream(
        store.spark, statement_landing_dir, STATEMENT_FEED, max_files
    ).selectExpr(
        "run_date",
        f"{STATEMENT_DATASET} AS dataset",
        "ticker",
        "fetch_id",
        "line_id AS row_id",
    )
    return start(
        store,
        RUN_PROGRESS,
        _get_first_occurrences(bars.unionByName(lines)),
        process_batch,
        every,
    )


def read_run_progress(store: Store) -> DataFrame:
    """Return the current progress counts, one row per run and dataset."""
    return store[RUN_PROGRESS].read()


def _get_first_occurrences(df: DataFrame) -> DataFrame:
    """Emit a separate row for each row ID, fetch ID and ticker when it first appears in a run.

    Uses an aggregation because ``dropDuplicates`` would shuffle all rows for a hot ticker to one
    task. Relies on the timestamp being constant within a batch and unchanged on replay.
    """

    def build_masked_struct(name: str) -> str:
        fields = (
            f"IF({column == name}, {column}, NULL) AS {column}"
            for column in _DISTINCT_COLUMNS
        )
        return f"struct({', '.join(fields)})"

    unpivot_expr = (
        f"inline(array({', '.join(map(build_masked_struct, _DISTINCT_COLUMNS))}))"
    )
    return (
        df.selectExpr(*_RUN_KEY, unpivot_expr, "current_timestamp() AS batch_time")
        .groupBy(*_RUN_KEY, *_DISTINCT_COLUMNS)
        .agg(*aliased_columns(is_new="min(batch_time) = max(batch_time)"))
        .filter("is_new")
    )


def _compute_count_increments(
    first_occurrences: DataFrame, companies: DataFrame
) -> DataFrame:
    id_increments = first_occurrences.selectExpr(
        *_RUN_KEY,
        "int(row_id IS NOT NULL) AS row_count",
        "int(fetch_id IS NOT NULL) AS response_count",
    )
    ticker_increments = (
        first_occurrences.filter("ticker IS NOT NULL")
        .join(companies.selectExpr("ticker", "1 AS tracked_tickers"), "ticker", "left")
        .selectExpr(
            *_RUN_KEY,
            "tracked_tickers",
            "int(tracked_tickers IS NULL) AS other_tickers",
        )
    )
    return union_all([id_increments, ticker_increments])
