"""Streaming tests for late, duplicate and split input, and for crash recovery between commits."""

from math import inf, nan

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    NEXT_RUN,
    PRICE_HEADER,
    RUN,
    price_feed_row,
    create_dataframe,
    statement_feed_row,
    sorted_values,
    staged_file,
    values,
)
from tests.comparison import assert_matches_sql
from tickerloom.queries import streams
from tickerloom.schema import (
    COMPANIES,
    PRICE_FEED,
    PRICES,
    STAGED_FILES,
    STATEMENT_FEED,
)
from tickerloom.sources.partitioned import PartitionedTable
from tickerloom.sources.store import Store, StoredTable
from tickerloom.sources.tables import read_table, create_scratch_store
from tickerloom.streaming import prices, progress, staged, statements
from tickerloom.streaming.backfill import FeedReplay, backfill


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Write rows to the landing folder, then run a stream from its saved state to completion."""

    def write_and_run(start_stream, table, rows, **options):
        landing_dir = str(tmp_path / table.name)
        create_dataframe(spark, table, rows).write.mode("append").parquet(landing_dir)
        start_stream(
            Store(spark, store.root), landing_dir, **options
        ).awaitTermination()

    return write_and_run


@pytest.fixture
def crash_after(monkeypatch):
    """Inject a single failure immediately after the given number of commits."""

    def inject_failure(commits):
        commit = StoredTable._publish
        remaining = [commits]

        def commit_then_fail(*args, **kwargs):
            commit(*args, **kwargs)
            remaining[0] -= 1
            if remaining[0] == 0:
                raise InterruptedError("The job died.")

        monkeypatch.setattr(StoredTable, "_publish", commit_then_fail)
        return pytest.raises(StreamingQueryException, match="The job died")

    return inject_failure


@pytest.mark.parametrize("commits", [1, 2])
def test_ingest_recovers_and_quarantined_bar_does_not_block_key(
    store, deliver, crash_after, commits
):
    first = [
        price_feed_row("AAA", "2025-01-02", inf),
        price_feed_row("AAA", "2025-01-03", nan),
        price_feed_row("ZZZ", "2025-01-03", 1.0),
    ]
    second = [
        price_feed_row("AAA", "2025-01-02", 10.005),
        price_feed_row("AAA", "2025-01-03", 5.0),
    ]

    with crash_after(commits):
        deliver(prices.start_price_ingest, PRICE_FEED, first)
    deliver(prices.start_price_ingest, PRICE_FEED, first + second)

    assert sorted_values(store[PRICES].read(), "date", "close") == [
        ("2025-01-02", "10.01"),
        ("2025-01-03", None),
    ]
    assert values(store[prices.QUARANTINED_BARS].read(), "bar_id") == [
        (first[0]["bar_id"],)
    ]


def test_new_stream_does_not_skip_batches_as_replays(spark, store, deliver, tmp_path):
    deliver(
        prices.start_price_ingest,
        PRICE_FEED,
        [price_feed_row("AAA", "2025-01-02", 1.0)],
    )
    new_store = create_scratch_store(spark, store.root, COMPANIES, PRICES)
    landing_dir = str(tmp_path / "new landing")
    create_dataframe(
        spark, PRICE_FEED, [price_feed_row("AAA", "2025-01-03", 2.0)]
    ).write.parquet(landing_dir)

    prices.start_price_ingest(new_store, landing_dir).awaitTermination()

    assert sorted_values(new_store[PRICES].read(), "close") == [("1.00",), ("2.00",)]


def test_yearly_prices_apply_revisions_and_ignore_stale_bars(store, deliver):
    def ingest_and_read_stats(*bars):
        deliver(prices.start_yearly_prices, PRICE_FEED, bars)
        return values(
            prices.yearly_prices(store), "trading_days", "avg_annual_price", "max_price"
        )

    original = [
        price_feed_row("AAA", "2025-01-02", 10.0),
        price_feed_row("AAA", "2025-01-03", 90.0),
    ]
    assert ingest_and_read_stats(*original) == [(2, "50.00", "90.00")]
    revised = ingest_and_read_stats(
        price_feed_row("AAA", "2025-01-03", 9.0, run_date=NEXT_RUN)
    )
    assert revised == [(2, "9.50", "10.00")]
    assert (
        ingest_and_read_stats(
            *original, price_feed_row("AAA", "2025-01-03", 70.0, fetch_id=99)
        )
        == revised
    )


def test_kpi_card_merges_line_items_across_batches(store, deliver, crash_after):
    null_revenue = statement_feed_row("AAA", "Total Revenue", {"2025-12-31": None})
    nan_revenue = statement_feed_row("AAA", "Total Revenue", {"2024-12-31": nan})
    revenue = statement_feed_row(
        "AAA", "Total Revenue", {"2025-12-31": 200.0, "2024-12-31": 100.0}
    )
    profit = statement_feed_row("AAA", "Net Income", {"2025-12-31": 50.0})

    def ingest_and_read_cards(*lines):
        deliver(statements.start_latest_kpi, STATEMENT_FEED, lines)
        return values(
            statements.read_kpi_cards(store), "period_date", "revenue", "net_margin_pct"
        )

    assert ingest_and_read_cards(revenue) == [("2025-12-31", "200.00", None)]
    with crash_after(1):
        ingest_and_read_cards(profit)
    assert ingest_and_read_cards() == [("2025-12-31", "200.00", "25.00")]
    assert ingest_and_read_cards(null_revenue) == [("2024-12-31", "100.00", None)]
    assert ingest_and_read_cards(nan_revenue, revenue) == []


@pytest.mark.parametrize("commits", [1, 2])
def test_each_change_raises_one_alert(store, deliver, crash_after, commits):
    amounts = [100.0, 120.0, nan, 120.001, 100.0]
    lines = [
        statement_feed_row("AAA", "Total Revenue", {"2025-12-31": amount})
        for amount in amounts
    ]

    deliver(statements.start_restatement_alerts, STATEMENT_FEED, lines[:1])
    with crash_after(commits):
        deliver(statements.start_restatement_alerts, STATEMENT_FEED, lines[1:3] * 2)
    deliver(statements.start_restatement_alerts, STATEMENT_FEED, lines)

    alerts = store[statements.RESTATEMENT_ALERTS].read()
    assert sorted_values(alerts, "line_id", "old_amount", "new_amount") == [
        (lines[1]["line_id"], "100.00", "120.00"),
        (lines[4]["line_id"], "120.00", "100.00"),
    ]


def test_replayed_run_does_not_duplicate_null_key_rows(store, deliver, crash_after):
    def build_run_files(run_date):
        rows = ("AAA,2024-01-02,,,,1,", ",2024-01-02,,,,1,")
        return [
            staged_file("AAA_stock_prices.csv", PRICE_HEADER, *rows, run_date=run_date)
        ]

    with crash_after(3):
        deliver(staged.start_staged_load, STAGED_FILES, build_run_files(RUN))
    deliver(staged.start_staged_load, STAGED_FILES, build_run_files(NEXT_RUN))

    assert sorted_values(store[PRICES].read(), "ticker", "loaded_run") == [
        ("AAA", str(RUN)),
        (None, str(RUN)),
        (None, str(NEXT_RUN)),
    ]


@pytest.mark.parametrize(
    "stream", ["yearly_prices", "latest_kpi", "restatement_alerts"]
)
def test_small_batch_avoids_full_state_scan(store, deliver, monkeypatch, stream):
    def build_bar(ticker, year):
        return price_feed_row(ticker, f"{year}-06-02", 1.0)

    def build_line(ticker, year):
        return statement_feed_row(ticker, "Total Revenue", {f"{year}-12-31": 1.0})

    start_stream, feed, build_row, state_table = {
        "yearly_prices": (
            prices.start_yearly_prices,
            PRICE_FEED,
            build_bar,
            prices.YEARLY_PRICES,
        ),
        "latest_kpi": (
            statements.start_latest_kpi,
            STATEMENT_FEED,
            build_line,
            statements.KPI_CARDS,
        ),
        "restatement_alerts": (
            statements.start_restatement_alerts,
            STATEMENT_FEED,
            build_line,
            statements.LAST_SEEN_FIGURES,
        ),
    }[stream]
    history = [build_row(f"T{n}", year) for n in range(1000) for year in (2024, 2025)]
    deliver(start_stream, feed, history, buckets=32)
    read_dfs = []

    def record_reads(read):
        return lambda *args: read_dfs.append(read(*args)) or read_dfs[-1]

    with monkeypatch.context() as patch:
        for table_cls in (StoredTable, PartitionedTable):
            patch.setattr(table_cls, "read", record_reads(table_cls.read))
        deliver(start_stream, feed, [build_row("T1", 2025)])

    assert (
        0 < sum(df.count() for df in read_dfs) < store[state_table].read().count() / 10
    )


def test_max_files_processes_full_backlog_in_batches(spark, store, tmp_path):
    for day in (2, 3, 6):
        bars = create_dataframe(
            spark, PRICE_FEED, [price_feed_row("AAA", f"2025-01-0{day}", 1.0)]
        )
        bars.coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
    prices.start_yearly_prices(
        store, str(tmp_path / "landing"), max_files=2
    ).awaitTermination()
    assert store[prices.YEARLY_PRICES].version == 2
    assert values(prices.yearly_prices(store), "trading_days") == [(3,)]


def test_running_stream_picks_up_new_files(spark, store, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    query = prices.start_yearly_prices(
        store, str(landing_dir), every="100 milliseconds"
    )
    try:
        for expected_days, trade_date in enumerate(
            ["2025-01-02", "2025-01-03"], start=1
        ):
            bars = create_dataframe(
                spark, PRICE_FEED, [price_feed_row("AAA", trade_date, 1.0)]
            )
            bars.write.mode("append").parquet(str(landing_dir))
            query.processAllAvailable()
            assert values(prices.yearly_prices(store), "trading_days") == [
                (expected_days,)
            ]
    finally:
        query.stop()


def test_results_are_independent_of_arrival_order(spark, messy_dir, tmp_path):
    store = create_scratch_store(spark, messy_dir, COMPANIES)

    def build_out_of_order_replay(table, id_column):
        # Replay every row twice, in pseudorandom order.
        df = read_table(spark, messy_dir, table).selectExpr(
            "*", "explode(array(1, 2)) AS copy"
        )
        return FeedReplay(df, f"hash({id_column}, copy)", str(tmp_path / table.name))

    bars = build_out_of_order_replay(PRICE_FEED, "bar_id")
    lines = build_out_of_order_replay(STATEMENT_FEED, "line_id")

    def start_all():
        prices.start_yearly_prices(store, bars.landing_dir).awaitTermination()
        statements.start_latest_kpi(store, lines.landing_dir).awaitTermination()
        return progress.start_run_progress(store, bars.landing_dir, lines.landing_dir)

    backfill([bars, lines], start_all)

    assert_matches_sql(
        prices.yearly_prices(store), streams.STREAM_YEARLY_PRICES_SQL, messy_dir
    )
    assert_matches_sql(
        statements.read_kpi_cards(store), streams.STREAM_LATEST_KPI_SQL, messy_dir
    )
    assert_matches_sql(
        progress.read_run_progress(store), streams.STREAM_RUN_PROGRESS_SQL, messy_dir
    )
