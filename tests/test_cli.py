"""End-to-end CLI tests, from CSV or feed ingestion to report publishing."""

import pytest

from tests.builders import (
    PRICE_HEADER,
    price_feed_row,
    create_dataframe,
    statement_feed_row,
    sorted_values,
    values,
    write_data_folder,
)
from tickerloom.cli import main
from tickerloom.queries.catalog import QUERIES
from tickerloom.schema import INCOME, PRICE_FEED, PRICES, STATEMENT_FEED
from tickerloom.sources.store import Store
from tickerloom.sources.tables import read_table


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@name`` to a path under ``tmp_path``."""

    def run_command(command, *extra_args):
        return main(
            [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
            + list(extra_args)
        )

    return run_command


def test_list_describes_every_query(run, capsys):
    assert run("list") == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_csv_load_query_and_publish_end_to_end(run, spark, tmp_path, capsys):
    (tmp_path / "watchlist.csv").write_text(
        'entry_id,ticker,name,headquarters,founded,business_model\n1,NA,"North, Inc.",,2001,TPO\n'
    )
    (tmp_path / "raw").mkdir()
    prices_path = tmp_path / "raw" / "NA_stock_prices.csv"
    assert run("prepare --store @store --watchlist @watchlist.csv") == 0

    prices_path.write_text(f"{PRICE_HEADER}\nNB,2025-01-02,1,1,1,12.345,100\n")
    assert run("load --staging @raw --store @store") == 1
    prices_path.write_text(f"{PRICE_HEADER}\nNA,2025-01-02,1,1,1,12.345,100\n")
    assert run("load --staging @raw --store @store") == 0

    run(
        "sql --data @store",
        "SELECT name, close FROM stock_prices JOIN companies USING (ticker)",
    )
    assert "|North, Inc.|12.35|" in capsys.readouterr().out
    run("query price_history --data @store --save @export --format csv")
    exported_df = spark.read.csv(str(tmp_path / "export"), header=True)
    assert values(exported_df) == [("NA", "2025-01-02", "12.35")]

    run("query price_history --data @store --tickers na")
    assert "12.35" not in capsys.readouterr().out
    with pytest.raises(SystemExit, match="does not take --tickers"):
        run("query load_all --data @store --tickers NA")
    run("publish --data @store --output @output --tickers ZZ NA ZZ")
    output_store = Store(spark, str(tmp_path / "output"))
    cards_df = output_store["company_cards"].read()
    assert values(cards_df, "ticker", "close") == [("ZZ", None), ("NA", "12.35")]
    assert values(output_store["stock_performance"].read(), "ticker") == [("NA",)]
    assert sorted_values(output_store["unreported_tickers"].read()) == [
        ("NA", "no_annual_revenue"),
        ("ZZ", "unknown"),
    ]


def test_load_and_withdraw_metrics(run, store, tmp_path):
    for run_date, customers in (("2026-03-01", 1), ("2026-03-08", 2)):
        (tmp_path / "raw" / run_date).mkdir(parents=True)
        (tmp_path / "raw" / run_date / "AAA_metrics_annual.csv").write_text(
            f"ticker,period_date,period_type,Customers\nAAA,2025-12-31,annual,{customers}\n"
        )
    assert run("load --staging @raw --store @store --metrics") == 0
    assert values(store["operating_metrics"].read(), "customers") == [(1,)]
    run("withdraw 2026-03-01 --staging @raw --store @store")
    assert values(store["operating_metrics"].read(), "customers") == [(2,)]


def test_query_combines_store_feeds_and_csv_files(run, store, tmp_path, capsys):
    for name in ("raw", "feeds"):
        (tmp_path / name).mkdir()
    (tmp_path / "raw" / "X_stock_prices.csv").write_text("ticker\nAAA\nINFILE\n")
    write_data_folder(
        tmp_path / "feeds", {PRICE_FEED: [price_feed_row("INFEED", "2025-01-02", 1.0)]}
    )

    run("query orphan_tickers --data @store @feeds --staging @raw")
    stdout = capsys.readouterr().out
    assert "INFILE" in stdout and "INFEED" in stdout and "AAA" not in stdout

    run("query scan_mixed_csv --data @raw")
    assert "|ticker|INFILE|" in capsys.readouterr().out


def test_load_fails_fast_on_missing_path(run, store, caplog):
    assert run("load --staging @nowhere --store @store") == 2
    assert "no staging folder" in caplog.text
    assert run("load --staging @ --store @nowhere") == 2
    assert "no table" in caplog.text


def test_backfill_then_compact_preserves_rows(run, store, tmp_path):
    (tmp_path / "feeds").mkdir()
    bars = [price_feed_row("AAA", f"2025-01-0{day}", float(day)) for day in range(1, 7)]
    write_data_folder(tmp_path / "feeds", {PRICE_FEED: bars})

    run("stream price-ingest --landing @landing --store @store --backfill @feeds")
    assert len(store[PRICES].folders) == 3
    run("compact --store @store --min-folders 3")

    assert len(store[PRICES].folders) == 1
    assert values(store[PRICES].read(), "close") == [
        (f"{day}.00",) for day in range(1, 7)
    ]


def test_feed_refresh_restate_and_publish_end_to_end(
    run, spark, store, tmp_path, capsys
):
    (tmp_path / "feeds").mkdir()
    statement_rows = [
        statement_feed_row("AAA", "Total Revenue", {"2025-12-31": 5.0}, fetch_id=1),
        statement_feed_row("AAA", "Net Income", {"2025-12-31": 1.0}, fetch_id=2),
    ]
    write_data_folder(tmp_path / "feeds", {STATEMENT_FEED: statement_rows})

    assert (
        run("refresh --feeds @feeds --staging @staging --store @store --retry-delay 0")
        == 0
    )
    assert values(store[INCOME].read(), "revenue", "net_income") == [(None, "1.00")]
    run("restate --feeds @feeds --store @store")
    run("publish --data @store --output @output")

    published_df = Store(spark, str(tmp_path / "output"))["profitability"].read()
    assert values(published_df) == [("AAA", "2025-12-31", "1.00", "20.00")]
    run("sql --data @output", "SELECT margin_label FROM cards")
    run("sql --data @store", "SELECT file_name FROM load_file_report")
    stdout = capsys.readouterr().out
    assert "20.0% net margin" in stdout and "AAA_income_annual.csv" in stdout


def test_stream_appends_to_adopted_store(run, spark, messy_dir, tmp_path):
    feed_df = create_dataframe(
        spark, PRICE_FEED, [price_feed_row("AAA", "2020-01-02", 1.0)]
    )
    feed_df.write.parquet(str(tmp_path / "landing" / "price_feed"))

    run("prepare --store @store --adopt", messy_dir)
    run("stream price-ingest --landing @landing --store @store")

    prices_df = read_table(spark, str(tmp_path / "store"), PRICES)
    assert prices_df.count() == read_table(spark, messy_dir, PRICES).count() + 1
