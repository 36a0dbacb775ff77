"""Tests for atomic table writes and idempotent store initialization."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    arrow_table,
    price_feed_row,
    create_dataframe,
    period_row,
    sorted_values,
    values,
)
from tickerloom.jobs import prepare
from tickerloom.schema import (
    COMPANIES,
    INCOME,
    MONEY,
    OPERATING_METRICS,
    PRICE_FEED,
    STORED_TABLES,
    WATCHLIST,
)
from tickerloom.session import ScratchSpace, new_scratch_path
from tickerloom.sources.folder import HadoopFolder
from tickerloom.sources.partitioned import PartitionedTable
from tickerloom.sources.store import Store, StoredTable
from tickerloom.sources.tables import read_feed, read_table, create_scratch_store


def crash(*_, **__):
    raise OSError("The storage went away.")


def test_failed_write_leaves_table_unchanged(spark, store):
    table = store["numbers"]
    table.append(spark.range(3))
    failing_df = spark.range(100, numPartitions=4).selectExpr(
        "IF(id < 99, id, raise_error('lost')) id"
    )

    for write in (table.append, table.replace):
        with pytest.raises(Exception, match="lost"):
            write(failing_df, {"job": 1})

    reopened = Store(spark, store.root)["numbers"]
    assert (reopened.read().count(), reopened.progress) == (3, {})


def test_reader_keeps_snapshot_when_table_is_replaced(spark, store):
    store["numbers"].append(spark.range(3))
    other_handle = Store(spark, store.root)["numbers"]
    snapshot_df = other_handle.read()
    store["numbers"].replace(store["numbers"].read().filter("id > 0"))
    assert (snapshot_df.count(), other_handle.read().count()) == (3, 2)


def test_append_allows_new_columns_but_rejects_type_changes(spark, store):
    table = store["numbers"]
    table.append(spark.range(1))
    table.append(spark.range(1, 2).selectExpr("id", "'new' AS note"))
    with pytest.raises(TypeError, match="id"):
        table.append(spark.range(1).selectExpr("string(id) AS id"))
    assert sorted_values(table.read()) == [(0, None), (1, "new")]


def test_control_file_is_never_overwritten(spark, tmp_path):
    folder = HadoopFolder(spark, str(tmp_path))
    folder.create_text("entry", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("entry", "second")
    assert folder.read_text("entry") == "first"


def test_merge_upserts_by_key_and_rewrites_only_affected_partitions(spark, store):
    def upsert(ids_df, version):
        updates_df = ids_df.selectExpr("string(id) AS ticker", f"{version} AS version")
        target = PartitionedTable(store["latest"], key=["ticker"], buckets=4 * version)
        target.merge(updates_df, target.partitions_of(updates_df))
        return set(target.table.folders)

    before = upsert(spark.range(40), 1)
    after = upsert(spark.range(1), 2)

    assert (len(before), len(after), len(before & after)) == (4, 4, 3)
    assert dict(values(store["latest"].read())) == {str(n): 1 for n in range(40)} | {
        "0": 2
    }


def test_scratch_space_cleans_up_only_its_own_tables(spark):
    other_df = ScratchSpace(spark).materialize(spark.range(3), "test")
    with ScratchSpace(spark) as scratch:
        scratch_file, *_ = scratch.materialize(spark.range(3), "test").inputFiles()
    assert not HadoopFolder(spark, scratch_file).has(".")
    assert other_df.count() == 3


def test_scratch_store_does_not_modify_source(spark, store):
    scratch_store = create_scratch_store(spark, store.root, COMPANIES)
    scratch_store[COMPANIES].replace(
        scratch_store[COMPANIES].read().filter("ticker = 'AAA'")
    )
    assert read_table(spark, scratch_store.root, COMPANIES).count() == 1
    assert read_table(spark, store.root, COMPANIES).count() == 2


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "test")
    second_path = new_scratch_path(spark, "test")
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_read_feed_ignores_extra_columns_but_rejects_missing_columns(spark, tmp_path):
    bars = arrow_table(
        {**PRICE_FEED.columns, "extra": "int"},
        [price_feed_row("AAA", "2025-01-02", 1.0)],
    )
    pq.write_table(bars, tmp_path / "price_feed.parquet")
    assert read_feed(spark, str(tmp_path), PRICE_FEED).columns == list(
        PRICE_FEED.columns
    )

    pq.write_table(bars.drop_columns("close"), tmp_path / "price_feed.parquet")
    with pytest.raises(ValueError, match="close"):
        read_feed(spark, str(tmp_path), PRICE_FEED)


def test_prepare_store_creates_all_tables_with_declared_schemas(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    prepare.prepare_store(store)
    prepare.prepare_store(store)
    for table in STORED_TABLES:
        assert store[table].read().dtypes == list(table.columns.items())
        assert store[table].version == 1


def test_register_companies_preserves_existing_rows_and_timestamps(spark, store):
    entries = [
        {"entry_id": 1, "ticker": "NEW", "name": None},
        {"entry_id": 2, "ticker": "NEW", "name": "First valid"},
        {"entry_id": 3, "ticker": "NEW", "name": "Later"},
        {"entry_id": 4, "ticker": "AAA", "name": "Renamed"},
        {"entry_id": 5, "ticker": "ELEVENCHARS", "name": "x" * 101},
    ]
    watchlist_df = create_dataframe(spark, WATCHLIST, entries)
    prepare.register_companies(store, watchlist_df, now=datetime(2026, 3, 1, 8, 30))
    version = store[COMPANIES].version
    prepare.register_companies(store, watchlist_df)

    assert store[COMPANIES].version == version
    assert sorted_values(store[COMPANIES].read(), "ticker", "name", "created_at") == [
        ("AAA", "AAA Inc.", None),
        ("BBB", "BBB Inc.", None),
        ("NEW", "First valid", "2026-03-01 08:30:00"),
    ]
    assert sorted_values(
        store[prepare.REJECTED_ENTRIES].read(), "entry_id", "broken_rules"
    ) == [
        (1, ["missing_name"]),
        (5, ["ticker_too_long", "name_too_long"]),
    ]


def test_migration_is_atomic_and_idempotent(spark, store, monkeypatch):
    legacy_schema = {**OPERATING_METRICS.columns, "recurring_revenue": "bigint"}
    rows = [
        period_row("AAA", "2024-12-31", customers=n, recurring_revenue=10**n)
        for n in (17, 18)
    ]
    metrics_table = store[OPERATING_METRICS]
    metrics_table.replace(spark.createDataFrame(arrow_table(legacy_schema, rows)))

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(StoredTable, "commit", crash)
        prepare.migrate_money_columns(store)
    assert sorted_values(metrics_table.read(), "recurring_revenue") == [
        (10**17,),
        (10**18,),
    ]

    old_types = prepare.migrate_money_columns(store)
    assert old_types[OPERATING_METRICS] == {"recurring_revenue": "bigint"}
    version = metrics_table.version
    assert prepare.migrate_money_columns(store)[OPERATING_METRICS] == {
        "recurring_revenue": MONEY
    }
    assert (metrics_table.version, store[INCOME].version) == (version, 1)
    assert sorted_values(metrics_table.read(), "customers", "recurring_revenue") == [
        (17, "100000000000000000.00"),
        (18, None),
    ]
