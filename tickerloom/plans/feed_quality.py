"""Profile the vendor feeds for missing data, unknown tickers and key skew."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tickerloom.functions.numbers import is_finite, percent
from tickerloom.functions.sql import literal, aliased_columns
from tickerloom.operators.keyed import build_id_bitmaps, join_aggregate, union_all
from tickerloom.plans import feeds, staged
from tickerloom.schema import (
    LOADED_TABLES,
    PRICE_FEED,
    STAGED_FILES,
    STATEMENT_FEED,
    Table,
)

# 2^14 HyperLogLog registers give a standard error below 1% in at most 16 kB per sketch.
_SKETCH_BITS = 14


def missing_feeds(
    companies: DataFrame,
    price_feed: DataFrame,
    statement_feed: DataFrame,
    start: date = feeds.HISTORY_START,
) -> DataFrame:
    """Return tracked companies' datasets that no run delivered: ``absent`` or always ``empty``."""
    responses = union_all(
        [
            feeds.summarize_price_responses(price_feed, start),
            feeds.summarize_statement_responses(statement_feed),
        ]
    )
    deliveries = responses.groupBy("ticker", "dataset").agg(
        *aliased_columns(delivered="bool_or(has_rows)")
    )
    return (
        feeds.build_expected_datasets(companies, LOADED_TABLES)
        .join(deliveries, ["ticker", "dataset"], "left")
        .filter("delivered IS NOT TRUE")
        .selectExpr(
            "ticker", "dataset", "IF(delivered IS NULL, 'absent', 'empty') AS reason"
        )
    )


def count_ticker_rows(
    price_feed: DataFrame, statement_feed: DataFrame, staged_files: DataFrame
) -> DataFrame:
    """Return the distinct row count and the first and last run date per source and ticker."""

    def aggregate_by_ticker(df: DataFrame, source: Table, count_expr: str) -> DataFrame:
        return df.groupBy(*aliased_columns(source=literal(source.name)), "ticker").agg(
            *aliased_columns(
                row_count=count_expr,
                first_run="min(run_date)",
                last_run="max(run_date)",
            )
        )

    def count_feed_rows(feed: DataFrame, source: Table, id_column: str) -> DataFrame:
        id_bitmaps = build_id_bitmaps(feed, ["ticker", "run_date"], id_column)
        return aggregate_by_ticker(id_bitmaps, source, "sum(bit_count(bits))")

    ticker_counts = union_all(
        [
            count_feed_rows(price_feed, PRICE_FEED, "bar_id"),
            count_feed_rows(statement_feed, STATEMENT_FEED, "line_id"),
            aggregate_by_ticker(
                staged.extract_tickers(staged_files), STAGED_FILES, "count(ticker)"
            ),
        ]
    )
    return ticker_counts.filter("row_count > 0")


def orphan_tickers(
    price_feed: DataFrame,
    statement_feed: DataFrame,
    staged_files: DataFrame,
    companies: DataFrame,
    watchlist: DataFrame,
) -> DataFrame:
    """Return tickers in the feeds or staged files that are missing from the company table."""
    ticker_counts = count_ticker_rows(price_feed, statement_feed, staged_files)
    orphans = ticker_counts.join(companies, "ticker", "left_anti")
    watchlist_tickers = watchlist.selectExpr("ticker", "true AS requested").distinct()
    return orphans.join(watchlist_tickers, "ticker", "left").selectExpr(
        "source",
        "ticker",
        "row_count",
        "first_run",
        "last_run",
        "requested IS NOT NULL AS on_watchlist",
    )


def line_item_coverage(statement_feed: DataFrame) -> DataFrame:
    """Return each line item's ticker coverage, cell completeness and mapped measure."""
    has_period_end = "cell.period_end IS NOT NULL"

    def cell_count_expr(condition: str) -> str:
        return f"coalesce(array_size(filter(cells, cell -> {condition})), 0)"

    labelled_lines = feeds.parse_statement_lines(
        statement_feed.filter("line_item IS NOT NULL")
    )
    label_counts = (
        labelled_lines.selectExpr(
            "line_id",
            "ticker",
            "kind",
            "label",
            "measure",
            f"{cell_count_expr(has_period_end)} AS dated_cells",
            f"{cell_count_expr(has_period_end + ' AND ' + is_finite('cell.amount'))} AS filled_cells",
        )
        .distinct()
        .groupBy("kind", "label", "measure")
        .agg(
            *aliased_columns(
                line_count="count(*)",
                ticker_count="count(DISTINCT ticker)",
                cell_count="sum(dated_cells)",
                filled_count="sum(filled_cells)",
            )
        )
    )
    kind_counts = labelled_lines.groupBy("kind").agg(
        *aliased_columns(kind_tickers="count(DISTINCT ticker)")
    )
    return (
        join_aggregate(label_counts, kind_counts, ["kind"])
        .selectExpr("*", f"{percent('ticker_count', 'kind_tickers')} AS coverage_pct")
        .drop("kind_tickers")
    )


def approx_feed_keys(price_feed: DataFrame) -> DataFrame:
    """Estimate distinct tickers and (ticker, date) keys per run, and cumulative distinct keys.

    One pass builds a HyperLogLog sketch per run; merging the sketches gives the cumulative count.
    """
    run_sketches = (
        feeds.parse_bars(price_feed)
        .groupBy("run_date")
        .agg(
            *aliased_columns(
                row_count="count(*)",
                tickers=f"hll_sketch_agg(xxhash64(ticker), {_SKETCH_BITS})",
                keys=f"hll_sketch_agg(xxhash64(ticker, date), {_SKETCH_BITS})",
            )
        )
    )
    # The unpartitioned window is safe because it processes only one sketch per run date.
    return run_sketches.selectExpr(
        "run_date",
        "row_count",
        "hll_sketch_estimate(tickers) AS ticker_estimate",
        "hll_sketch_estimate(keys) AS key_estimate",
        """hll_sketch_estimate(hll_union_agg(keys) OVER (ORDER BY run_date))
           AS cumulative_key_estimate""",
    )


def frequent_feed_tickers(price_feed: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the tickers that account for at least ``min_share`` of the feed's rows.

    A frequent-items sketch returns at most ``2 / min_share`` candidates with no false negatives.
    Only the candidates are counted individually, which avoids shuffling a count for every ticker.
    """
    candidates = price_feed.stat.freqItems(["ticker"], min_share / 2).first()[0]
    ticker = col("ticker")
    return (
        price_feed.groupBy(when(ticker.isin(candidates), ticker).alias("ticker"))
        .agg(*aliased_columns(row_estimate="count(*)"))
        .selectExpr("*", "sum(row_estimate) OVER () AS total_rows")
        .filter(f"ticker IS NOT NULL AND row_estimate >= {min_share} * total_rows")
    )
