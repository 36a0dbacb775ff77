"""Compact the small files left by loads and micro-batches to keep reads fast.

Every commit adds a folder. Compaction rewrites a table's small folders into one with full-sized
files and verifies the row count and checksum before committing the swap. Large folders are
skipped, so the cost scales with the amount of new data rather than the size of the table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row

from tickerloom.functions.sql import literal
from tickerloom.jobs.inserts import clustering_order
from tickerloom.operators.keyed import union_all
from tickerloom.schema import FACT_TABLES, FactTable, to_ddl
from tickerloom.session import run_concurrently
from tickerloom.sources.folder import HadoopFolder
from tickerloom.sources.partitioned import is_partitioned
from tickerloom.sources.store import Store

log = logging.getLogger(__name__)

_FACT_TABLES = {table.name: table for table in FACT_TABLES}


def compact(
    store: Store, min_folders: int = 16, large_bytes: float = 2**30
) -> list[str]:
    """Compact tables with at least ``min_folders`` folders under ``large_bytes``; return their names.

    Rows, ids and load and stream progress are preserved, and loads and streams may append
    concurrently. Partitioned tables are skipped because they do not accumulate folders.
    """
    spark = store.spark
    small_folders = {
        name: [
            path
            for path in store[name].folders
            if HadoopFolder(spark, path).size() < large_bytes
        ]
        for name in store.table_names()
        if not is_partitioned(store[name])
    }
    tables_to_compact = [
        name
        for name, folders in small_folders.items()
        if folders and len(folders) >= min_folders
    ]
    run_concurrently(
        spark,
        lambda name: _compact_folders(store, name, small_folders[name]),
        tables_to_compact,
    )
    return tables_to_compact


def describe_facts(store: Store) -> DataFrame:
    """Return the row count, date range and maximum id of each fact table."""
    return union_all(
        store[table]
        .read()
        .selectExpr(
            f"{literal(table.name)} AS table_name",
            "count(*) AS row_count",
            f"min({table.date_column}) AS first_date",
            f"max({table.date_column}) AS last_date",
            "max(id) AS highest_id",
        )
        for table in FACT_TABLES
    )


def _compact_folders(store: Store, name: str, folders: list[str]) -> None:
    table = store[name]
    fact_table = _FACT_TABLES.get(name)
    reader = store.spark.read.schema(to_ddl(table.columns))
    df = reader.parquet(*folders)
    compacted_path = table.write(
        _cluster_rows(df, fact_table) if fact_table else df.hint("rebalance")
    )
    if _count_and_checksum(reader.parquet(compacted_path)) != _count_and_checksum(df):
        raise RuntimeError(
            f"The copy of {name} in {compacted_path} differs from the original."
        )
    table.substitute(folders, [compacted_path])
    log.info("Compacted %d folders of %s.", len(folders), name)


def _cluster_rows(df: DataFrame, table: FactTable) -> DataFrame:
    # Include id in the sort to avoid partition skew, since any number of rows can have null keys.
    return df.orderBy(*clustering_order(table), "id")


def _count_and_checksum(df: DataFrame) -> Row:
    """Return the row count and an order-independent checksum of the rows."""
    return df.selectExpr("count(*)", "sum(CAST(xxhash64(*) AS decimal(19,0)))").first()
