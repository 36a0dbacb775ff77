"""Tests for the files that the collect job writes to the staging folder."""

from datetime import date
from math import inf, nan
from pathlib import Path

import pytest

from tests.builders import (
    NEXT_RUN,
    RUN,
    THIRD_RUN,
    price_feed_row,
    company,
    create_dataframe,
    statement_feed_row,
    sorted_values,
    values,
)
from tickerloom.jobs.collect import collect
from tickerloom.jobs.staging_area import StagingArea
from tickerloom.schema import (
    BALANCE,
    COMPANIES,
    INCOME,
    PRICE_FEED,
    PRICES,
    STATEMENT_FEED,
)


@pytest.fixture
def staging(spark, tmp_path):
    return StagingArea(spark, str(tmp_path / "staged 100%"))


@pytest.fixture
def small_tasks(spark):
    """Disable AQE partition coalescing so partitions stay separate, as with large data."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def run_collect(staging, bars=(), lines=(), tickers=("AAA", "BBB"), **options):
    spark = staging.spark
    collect(
        staging,
        create_dataframe(spark, COMPANIES, map(company, tickers)),
        price_feed=create_dataframe(spark, PRICE_FEED, bars),
        statement_feed=create_dataframe(spark, STATEMENT_FEED, lines),
        **options,
    )


def current_paths(staging):
    entries = staging.folder.collected().orderBy("part").collect()
    return {
        entry.path: str(Path(entry.subfolder, entry.file_name)) for entry in entries
    }


def read_staged_lines(staging):
    """Return the lines of each logged file, concatenating its parts under a single header."""
    files = {}
    for path, name in current_paths(staging).items():
        header, *rows = Path(staging.path, path).read_text().splitlines()
        files.setdefault(name, [header]).extend(rows)
        assert header == files[name][0]
    return files


def test_price_file_contains_latest_retry_within_requested_range(staging):
    redelivered = price_feed_row(
        "AAA", "2025-01-03", 10.005, offset=540, fetch_id=2, open=nan, volume=7
    )
    bars = [
        price_feed_row("AAA", "2025-01-06", 1.0, fetch_id=1),
        redelivered,
        redelivered,
        price_feed_row("AAA", "2025-01-02", inf, fetch_id=2),
        price_feed_row("AAA", "2025-01-01", 1.0, fetch_id=2),
        price_feed_row("AAA", RUN, 1.0, fetch_id=3),
        price_feed_row("ZZZ", "2025-01-03", 1.0),
    ]
    run_collect(staging, bars, tables=[PRICES], start=date(2025, 1, 2))

    assert read_staged_lines(staging) == {
        "2026-03-01/AAA_stock_prices.csv": [
            "ticker,date,open,high,low,close,volume",
            "AAA,2025-01-03,,,,10.005,7",
            "AAA,2025-01-02,,,,Infinity,",
        ]
    }
    assert values(staging.listing(), "ticker", "fetch_id", "data_rows") == [
        ("AAA", 2, 2)
    ]
    assert sorted_values(staging.skipped(), "ticker", "fetch_id", "outcome") == [
        ("AAA", 3, "empty"),
        ("BBB", None, "absent"),
    ]
    assert values(staging.summary()) == [("stock_prices", 1, 1, 1)]


def test_statement_file_preserves_all_line_items(staging):
    items = [
        (" Total Debt\t", {"2023-12-31": 50.0, "2022-12-31": None}),
        ("Total Debt", {"2023-12-31": 51.0, "2022-12-31": 41.0, "2021-12-31": 31.0}),
        ('Plant, "Net"', {"2023-12-31": 7.0, None: 8.0}),
        (None, {"2020-12-31": 1.0}),
    ]
    lines = [
        statement_feed_row("AAA", label, amounts, kind="balance")
        for label, amounts in items
    ]
    run_collect(staging, lines=lines, tables=[BALANCE])

    assert read_staged_lines(staging) == {
        "2026-03-01/AAA_balance_annual.csv": [
            "ticker,period_date,period_type," + ",".join(BALANCE.labels.values()),
            "AAA,2023-12-31,annual,,50.0,,",
            "AAA,2022-12-31,annual,,,,",
            "AAA,2021-12-31,annual,,31.0,,",
            "AAA,2020-12-31,annual,,,,",
        ],
        "2026-03-01/AAA_balance_annual.items.csv": [
            "ticker,period_date,period_type,line_item,amount",
            'AAA,2023-12-31,annual,"Plant, ""Net""",7.0',
            "AAA,2023-12-31,annual,Total Debt,50.0",
            "AAA,2022-12-31,annual,Total Debt,",
            "AAA,2021-12-31,annual,Total Debt,31.0",
        ],
    }


def test_later_run_overwrites_only_refetched_files(staging):
    days = ("2025-01-02", "2025-01-03")
    first_run = [
        price_feed_row(ticker, day, 1.0) for ticker in ("AAA", "BBB") for day in days
    ]
    second_run = [
        price_feed_row("AAA", "2025-01-06", 2.0, run_date=NEXT_RUN),
        price_feed_row("BBB", "2018-01-02", 2.0, run_date=NEXT_RUN),
    ]
    run_collect(staging, first_run, folder_per_run=False)
    run_collect(staging, second_run, folder_per_run=False)
    after_second_run = read_staged_lines(staging)
    run_collect(staging, first_run, folder_per_run=False)

    assert read_staged_lines(staging) == after_second_run
    assert after_second_run["AAA_stock_prices.csv"][1:] == ["AAA,2025-01-06,,,,2.0,"]
    assert sorted_values(staging.listing(), "file_name", "run_date", "data_rows") == [
        ("AAA_stock_prices.csv", str(NEXT_RUN), 1),
        ("BBB_stock_prices.csv", str(RUN), 2),
    ]


def test_unsafe_tickers_do_not_cause_hidden_files_or_path_traversal(staging):
    tickers = ["../UP", "_LOW", ".DOT", "A:B", "50%2F", "C+D E", "[A]*", "電" * 100]
    run_collect(
        staging,
        [price_feed_row(t, "2025-01-02", 1.0) for t in tickers],
        tickers=tickers,
    )

    run_folder = Path(staging.path, "_collected", str(RUN))
    assert len(list(run_folder.glob("*/[!._]*.csv"))) == len(tickers)
    for files_df in (staging.files(), staging.folder.files()):
        assert sorted_values(files_df, "file_name") == [
            (f"{ticker}_stock_prices.csv",) for ticker in sorted(tickers)
        ]


def test_long_response_is_written_in_arrival_order(staging):
    bars = [
        price_feed_row("AAA", "2025-01-02", float(n), bar_id=n * 5000)
        for n in range(-20, 20)
    ]
    run_collect(staging, reversed(bars), tables=[PRICES])
    assert values(staging.price_rows(), "close") == [
        (float(n),) for n in range(-20, 20)
    ]


def test_redelivery_does_not_change_staged_files(spark, staging):
    sparse_id_bars = [
        price_feed_row("AAA", "2025-01-02", 1.0, bar_id=n << 20) for n in range(9)
    ]
    bars_df = create_dataframe(spark, PRICE_FEED, sparse_id_bars)
    lines_df = create_dataframe(
        spark,
        STATEMENT_FEED,
        [statement_feed_row("AAA", "EBITDA", {"2025-12-31": 1.0})],
    )

    def stage_and_read(delivery_count):
        copies_expr = f"explode(sequence(1, {delivery_count})) AS copy"
        feeds = [
            df.selectExpr("*", copies_expr).drop("copy") for df in (bars_df, lines_df)
        ]
        collect(staging, ["AAA"], price_feed=feeds[0], statement_feed=feeds[1])
        return read_staged_lines(staging), sorted(
            Path(path).name for path in current_paths(staging)
        )

    assert stage_and_read(1) == stage_and_read(20_000)


def test_large_response_is_split_across_tasks_and_replaced_by_next_run(
    spark, staging, small_tasks
):
    def read_staged_closes():
        return [
            float(row.split(",")[5])
            for row in read_staged_lines(staging)["AAA_stock_prices.csv"][1:]
        ]

    bars_df = (
        create_dataframe(
            spark,
            PRICE_FEED,
            [price_feed_row("AAA", "2025-01-02", 0.0, run_date=NEXT_RUN)],
        )
        .selectExpr(
            "* EXCEPT (bar_id, close)", "explode(sequence(19999L, -20000L)) AS bar_id"
        )
        .selectExpr("*", "double(bar_id) AS close")
    )
    lines_df = (
        create_dataframe(
            spark,
            STATEMENT_FEED,
            [statement_feed_row("AAA", None, {"2025-12-31": 1.0})],
        )
        .selectExpr(
            "* EXCEPT (line_id, line_item)", "explode(sequence(1L, 40000L)) AS line_id"
        )
        .selectExpr("*", "string(line_id) AS line_item")
    )
    collect(
        staging,
        ["AAA"],
        price_feed=bars_df,
        statement_feed=lines_df,
        folder_per_run=False,
    )

    assert read_staged_closes() == list(range(-20000, 20000))
    assert values(staging.price_rows(), "close") == [
        (close,) for close in read_staged_closes()
    ]
    assert values(staging.statement_rows(INCOME), "filled_items") == [(40000,)]
    assert sorted_values(staging.listing(), "data_rows") == [(1,), (40000,)]
    parts = (Path(staging.path, path).read_text() for path in current_paths(staging))
    assert max(part.count("\n") for part in parts) <= 2**14

    run_collect(
        staging,
        [price_feed_row("AAA", "2025-01-02", 7.0, run_date=THIRD_RUN)],
        folder_per_run=False,
    )
    assert read_staged_closes() == [7.0]


def test_missing_feed_raises(spark, staging):
    with pytest.raises(ValueError, match="feed"):
        collect(
            staging,
            create_dataframe(spark, COMPANIES, []),
            price_feed=create_dataframe(spark, PRICE_FEED, []),
        )
