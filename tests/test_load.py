"""Tests for strict and lenient (quarantining) loads. The malformed CSV rows are synthetic."""

import itertools

import pytest

from tests.builders import (
    NEXT_RUN,
    PRICE_HEADER,
    RUN,
    THIRD_RUN,
    create_dataframe,
    sorted_values,
    staged_file,
    values,
)
from tickerloom.jobs import load
from tickerloom.jobs.quarantine import QUARANTINE, load_with_quarantine
from tickerloom.schema import (
    BALANCE,
    COMPANIES,
    FILE_REPORT,
    INCOME,
    LOADED_TABLES,
    OPERATING_METRICS,
    PRICES,
    STAGED_FILES,
)
from tickerloom.sources import staging
from tickerloom.sources.staging import StagingFolder
from tickerloom.sources.store import Store, StoredTable
from tickerloom.sources.tables import read_table, create_scratch_store

INCOME_HEADER = "ticker,period_date,period_type,Total Revenue"


def income_file(*rows, name="AAA_income_annual.csv", run_date=RUN):
    return staged_file(name, INCOME_HEADER, *rows, run_date=run_date)


def price_file(*rows, run_date=RUN):
    return staged_file("AAA_stock_prices.csv", PRICE_HEADER, *rows, run_date=run_date)


def load_files(store, files, *tables, **options):
    files_df = create_dataframe(store.spark, STAGED_FILES, files)
    return load.load_runs(store, files_df, tables or LOADED_TABLES, **options)


def rows_by_id(store, table, *columns):
    return values(store[table].read().orderBy("id"), *columns)


def test_first_write_wins_and_null_keys_never_conflict(store):
    first_file = income_file(
        "AAA,2023-12-31,annual,", "AAA,2023-12-31,annual,101", ",2023-12-31,annual,1"
    )
    second_file = income_file(
        "AAA,2023-12-31,annual,999",
        "AAA,2023-12-31,quarterly,30",
        "AAA,2010-12-31,annual,5",
        "AAA,2023-12-31,,2",
        "AAA,2023-12-31,,3",
        ",2023-12-31,annual,4",
        run_date=NEXT_RUN,
    )
    load_files(store, [first_file], INCOME)
    load_files(store, [first_file, second_file], INCOME)

    revenues = [revenue for (revenue,) in rows_by_id(store, INCOME, "revenue")]
    assert revenues == [None, "1.00", "30.00", "5.00", "2.00", "3.00", "4.00"]
    assert load_files(store, [first_file, second_file], INCOME) == []
    assert store[INCOME].read().select("id").distinct().count() == len(revenues)


def test_ids_are_ordered_by_run_file_name_and_row(spark, store):
    file_keys = itertools.product((RUN, NEXT_RUN), range(100, 140))
    files = [
        income_file(
            *(
                f",2023-12-31,annual,{2 * file_index + row_index}"
                for row_index in range(2)
            ),
            name=f"{name}_income_annual.csv",
            run_date=run_date,
        )
        for file_index, (run_date, name) in enumerate(file_keys)
    ]
    load.load_runs(
        store,
        create_dataframe(spark, STAGED_FILES, reversed(files)).repartition(5),
        [INCOME],
    )
    assert rows_by_id(store, INCOME, "revenue") == [(f"{n}.00",) for n in range(160)]
    assert rows_by_id(store, INCOME, "id") == [(n + 1,) for n in range(160)]


def test_new_prices_are_written_in_year_order(store):
    days = ["2025-01-02", "2019-01-02", "2025-01-03", "2021-01-04"]
    load_files(store, [price_file(*(f"AAA,{day},,,,1," for day in days))], PRICES)
    assert values(store[PRICES].read(), "date") == [(day,) for day in sorted(days)]


def test_each_file_is_parsed_with_its_own_header(store):
    files = [
        staged_file(
            "AAA_income_annual.csv",
            "period_date,Total Revenue,Net Income,Total Revenue,ticker,period_type",
            "2023-12-31,100.0,7.005,1,AAA,annual",
        ),
        staged_file(
            "BBB_income_quarterly.csv",
            'ticker,"Odd, Label",Net Income,total revenue,period_type,period_date',
            'BBB,"1,5",$9,200,quarterly,2023-12-31',
        ),
        income_file("AAA,2020-12-31,ttm,1", name="AAA_income_ttm.csv"),
    ]
    load_files(store, files, INCOME)
    assert rows_by_id(store, INCOME, "ticker", "revenue", "net_income") == [
        ("AAA", "100.00", "7.01"),
        ("BBB", None, None),
    ]


def test_invalid_row_fails_its_table_and_skips_remaining_tables_in_run(store):
    balance = (
        "old_balance_copy.txt",
        "ticker,period_date,period_type",
        "AAA,2023-12-31,annual",
    )
    files = [
        price_file("AAA,2024-01-02,1,2,NaN,1.005,1234.0"),
        income_file("AAA,2023-12-31,annual,1", "ZZZ,2023-02-30,semiannually,1"),
        staged_file(*balance),
        income_file("AAA,2023-12-31,annual,2", run_date=NEXT_RUN),
    ]
    attempts = load_files(store, files)

    assert [(attempt.status, attempt.added_rows) for attempt in attempts] == [
        *[("committed", 1), ("failed", 0), ("skipped", 0), ("skipped", 0)],
        *[("committed", 0), ("committed", 1), ("committed", 0), ("committed", 0)],
    ]
    assert attempts[1].reason == (
        "1 invalid rows (bad_date, too_long, unknown_ticker), first in AAA_income_annual.csv"
    )
    assert rows_by_id(store, PRICES, "low", "close", "volume") == [(None, "1.01", 1234)]
    assert rows_by_id(store, INCOME, "revenue", "loaded_run") == [
        ("2.00", str(NEXT_RUN))
    ]
    assert store[BALANCE].read().isEmpty()
    report_df = store[FILE_REPORT].read().filter("invalid_rows > 0")
    assert values(report_df, "file_name", "offered_rows") == [
        ("AAA_income_annual.csv", 2)
    ]


def test_failed_run_loads_after_files_are_repaired(store):
    (failed,) = load_files(store, [price_file("AAA,2024-01-02,1,1,1,1e8,1")], PRICES)
    (repaired,) = load_files(store, [price_file("AAA,2024-01-02,1,1,1,1,1")], PRICES)
    assert (failed.broken_rules, repaired.added_rows) == (["bad_number"], 1)


def test_folder_and_table_sources_load_identically(spark, sample_dir, tmp_path):
    files_df = read_table(spark, sample_dir, STAGED_FILES)
    for file in files_df.collect():
        path = tmp_path / str(file.run_date) / file.file_name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(file.body.encode())

    from_table, from_folder = (
        load.load_runs(
            create_scratch_store(spark, sample_dir, COMPANIES, *LOADED_TABLES), source
        )
        for source in (files_df, str(tmp_path))
    )
    assert from_folder == from_table


def test_files_outside_dated_subfolders_use_given_run_date(spark, tmp_path):
    (tmp_path / "100% sure.csv").write_text("a\n")
    (tmp_path / "empty.csv").touch()
    files_df = StagingFolder(spark, str(tmp_path), run_date=RUN).files()
    assert sorted_values(files_df, "run_date", "file_name", "body") == [
        (str(RUN), "100% sure.csv", "a\n"),
        (str(RUN), "empty.csv", ""),
    ]


def test_reads_only_selected_runs_and_ignores_hadoop_internal_files(spark, tmp_path):
    names = [
        "b",
        "deep/a",
        "deeper/a",
        "_SUCCESS",
        ".b.crc",
        "_temporary/c",
        "d._COPYING_",
    ]
    paths = [f"{RUN}/old", "_log/c", *(f"{NEXT_RUN}/{name}" for name in names)]
    for path in map(tmp_path.joinpath, paths):
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(b"not UTF-8: \xff")
    files_df = StagingFolder(spark, str(tmp_path)).files(f"run_date <> DATE'{RUN}'")
    assert values(files_df, "run_date", "file_name") == [
        (str(NEXT_RUN), name) for name in "aab"
    ]
    assert len(set(values(files_df, "file_id"))) == 3


def test_large_folder_is_listed_in_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(staging, "_NAMES_PER_BATCH", 7)
    for n in range(100):
        (tmp_path / f"{n}.csv").touch()
    assert (
        StagingFolder(spark, str(tmp_path)).listing().select("path").distinct().count()
        == 100
    )


def test_folder_reload_processes_only_new_or_changed_files(store, tmp_path):
    folder = tmp_path / "raw"
    folder.mkdir()

    def write_and_load(**closes):
        for prefix, close in closes.items():
            name = f"{prefix.replace('dot', '.')}_stock_prices.csv"
            (folder / name).write_text(f"{PRICE_HEADER}\n,2025-01-02,,,,{close},\n")
        return [
            (a.file_count, a.added_rows)
            for a in load.load_runs(store, str(folder), [PRICES])
        ]

    assert write_and_load(AAA=1, _X=2, dotDJI=3) == [(3, 3)]
    assert write_and_load(AAA=4, BBB=5) == [(2, 2)]
    assert write_and_load(AAA=1) == []
    assert sorted_values(store[PRICES].read(), "close") == [
        (f"{n}.00",) for n in range(1, 6)
    ]


def test_table_reload_processes_only_files_added_to_loaded_run(store):
    files = [
        income_file(f",2023-12-31,annual,{n}", name=f"{n}_income_annual.csv")
        for n in (1, 2)
    ]
    load_files(store, files[:1], INCOME)
    (second_load,) = load_files(store, files, INCOME)
    assert (second_load.file_count, rows_by_id(store, INCOME, "revenue")) == (
        1,
        [("1.00",), ("2.00",)],
    )


def test_metrics_load_rounds_once_nulls_invalid_values_and_fails_on_overflow(
    spark, store
):
    def build_metrics_file(run_date, *partial_rows):
        header = (
            "period_type,ticker,period_date,Customers,Installed MW,Recurring Revenue"
        )
        rows = (f"annual,AAA,{row}" for row in partial_rows)
        return staged_file("AAA_metrics_annual.csv", header, *rows, run_date=run_date)

    files = [
        build_metrics_file(RUN, "2023-12-31,2147483647.5,1,1"),
        build_metrics_file(NEXT_RUN, "2023-12-31,1,1e30,1"),
        build_metrics_file(
            THIRD_RUN, "2023-12-31,0.495,1.005,7.255", "2024-12-31,many,n/a,1e30"
        ),
    ]
    attempts = load.load_metrics(store, create_dataframe(spark, STAGED_FILES, files))

    assert [attempt.broken_rules for attempt in attempts] == [
        ["overflow"],
        ["overflow"],
        [],
    ]
    assert rows_by_id(store, OPERATING_METRICS, *OPERATING_METRICS.value_columns) == [
        ("1.01", 0, "7.26"),
        (None, None, None),
    ]


@pytest.mark.parametrize("settled", [1, 2, 5])
def test_interrupted_load_resumes_without_data_loss_or_duplicates(store, settled):
    runs = (RUN, NEXT_RUN, THIRD_RUN)
    files = [
        file
        for n, run_date in enumerate(runs)
        for file in (
            price_file(
                f"AAA,2024-01-02,,,,{n},", f",2024-01-02,,,,{n},", run_date=run_date
            ),
            income_file(
                f"AAA,2023-12-31,annual,{n}", f"AAA,2023-12-31,,{n}", run_date=run_date
            ),
        )
    ]
    attempts = []

    def interrupt_load(attempt):
        attempts.append(attempt)
        if len(attempts) > settled:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        load_files(store, files, PRICES, INCOME, before_each=interrupt_load)
    committed_count = store[PRICES].read().count() + store[INCOME].read().count()
    assert committed_count == sum([2, 2, 1, 1, 1][:settled])

    reopened_store = Store(store.spark, store.root)
    assert len(load_files(reopened_store, files, PRICES, INCOME)) == 6 - settled
    expected = [("0.00",), ("0.00",), ("1.00",), ("2.00",)]
    assert rows_by_id(reopened_store, PRICES, "close") == expected
    assert rows_by_id(reopened_store, INCOME, "revenue") == expected


def test_quarantined_row_does_not_block_valid_rows(spark, store):
    load_files(store, [price_file("AAA,2024-01-02,,,,1,")], PRICES)
    rows = [
        "AAA,2024-01-02,,,,2,",
        "AAA,2024-01-03,,,,halted,",
        "AAA,2024-01-03,,,,3,",
        "AAA,2024-01-03,,,,4,",
        ",2024-01-03,,,,5,",
    ]
    files_df = create_dataframe(
        spark, STAGED_FILES, [price_file(*rows, run_date=NEXT_RUN)]
    )

    outcomes = sorted_values(load_with_quarantine(store, files_df), "row_no", "outcome")

    assert [outcome for _, outcome in outcomes] == [
        *("already_stored", "quarantined", "inserted", "duplicate", "inserted")
    ]
    assert load_with_quarantine(store, files_df).isEmpty()
    assert rows_by_id(store, PRICES, "close") == [("1.00",), ("3.00",), ("5.00",)]
    assert values(
        store[QUARANTINE].read(), "file_name", "row_no", "line", "broken_rules"
    ) == [("AAA_stock_prices.csv", 2, rows[1], ["bad_number"])]


def test_retried_lenient_load_does_not_duplicate_quarantined_rows(
    spark, store, monkeypatch
):
    files_df = create_dataframe(
        spark, STAGED_FILES, [price_file("AAA,never,,,,1,", ",2024-01-03,,,,5,")]
    )
    original_commit = StoredTable.commit

    def fail_on_prices(table, *args):
        if table is store[PRICES]:
            raise InterruptedError
        original_commit(table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "commit", fail_on_prices)
        load_with_quarantine(store, files_df)
    load_with_quarantine(store, files_df)

    assert (store[QUARANTINE].read().count(), store[PRICES].read().count()) == (1, 1)
