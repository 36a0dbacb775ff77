"""Tests that compaction rewrites a table's files without changing its contents."""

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
from tickerloom.jobs.compact import compact
from tickerloom.jobs.load import load_runs
from tickerloom.schema import PRICES, STAGED_FILES
from tickerloom.sources.partitioned import PartitionedTable
from tickerloom.sources.store import StoredTable


def test_preserves_rows_ids_and_loaded_runs(spark, store):
    keys = {RUN: "BBB,2025-01-02", NEXT_RUN: "AAA,2025-06-02", THIRD_RUN: ",2024-01-02"}
    files_df = create_dataframe(
        spark,
        STAGED_FILES,
        [
            staged_file(
                "X_stock_prices.csv", PRICE_HEADER, f"{key},,,,1,", run_date=run_date
            )
            for run_date, key in keys.items()
        ],
    )
    load_runs(store, files_df, [PRICES])
    rows_before = sorted_values(store[PRICES].read())

    assert compact(store, min_folders=3) == [PRICES.name]

    assert len(store[PRICES].folders) == 1
    assert sorted_values(store[PRICES].read()) == rows_before
    assert values(store[PRICES].read(), "ticker") == [(None,), ("AAA",), ("BBB",)]
    assert load_runs(store, files_df, [PRICES]) == []


@pytest.fixture
def events(spark, store):
    """Create a table with ids 0 and 1, each stored in a separate folder."""
    for event_id in range(2):
        store["events"].append(spark.range(event_id, event_id + 1))
    return store["events"]


@pytest.fixture
def while_copying(monkeypatch):
    """Return a function that schedules a concurrent job just before the next table write."""

    def schedule(concurrent_job):
        def patched_write(table, df):
            monkeypatch.undo()
            concurrent_job()
            return table.write(df)

        monkeypatch.setattr(StoredTable, "write", patched_write)

    return schedule


def test_skips_large_folders_and_partitioned_tables(spark, store, events):
    events.append(spark.range(2, 100_000))
    large_folder = events.folders[-1]
    PartitionedTable(store["latest"], key=["ticker"]).replace(
        spark.range(20).toDF("ticker")
    )

    assert compact(store, min_folders=2, large_bytes=50_000) == ["events"]

    assert events.folders[1:] == [large_folder]
    assert events.read().count() == 100_000


def test_preserves_concurrently_appended_rows(spark, store, events, while_copying):
    while_copying(lambda: events.append(spark.range(2, 3), {"batch": 7}))
    compact(store, min_folders=2)
    assert sorted_values(events.read()) == [(0,), (1,), (2,)]
    assert (len(events.folders), events.progress) == (2, {"batch": 7})


def test_does_not_restore_concurrently_replaced_rows(
    spark, store, events, while_copying
):
    while_copying(lambda: events.replace(spark.range(2, 3)))
    with pytest.raises(FileExistsError, match="changed"):
        compact(store, min_folders=2)
    assert values(events.read()) == [(2,)]


def test_full_table_rewrite_fails_on_concurrent_append(spark, events, while_copying):
    while_copying(lambda: events.append(spark.range(2, 3)))
    with pytest.raises(FileExistsError, match="changed"):
        events.replace(events.read())
    assert sorted_values(events.read()) == [(0,), (1,), (2,)]


def test_corrupt_copy_is_not_committed(spark, store, events, monkeypatch):
    original_write = StoredTable.write
    monkeypatch.setattr(
        StoredTable, "write", lambda table, _: original_write(table, spark.range(1, 3))
    )
    with pytest.raises(RuntimeError, match="differs"):
        compact(store, min_folders=2)
    assert sorted_values(events.read()) == [(0,), (1,)]
