"""Read tables from a data directory: a store, or a folder with one ``NAME.parquet`` per table."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tickerloom.schema import (
    ALL_TABLES,
    FILE_REPORT,
    OPERATING_METRICS,
    STAGED_FILES,
    STATEMENT_FEED,
    Table,
    to_ddl,
)
from tickerloom.session import run_concurrently, new_scratch_path, ensure_min_partitions
from tickerloom.sources.folder import HadoopFolder
from tickerloom.sources.staging import StagingFolder
from tickerloom.sources.store import Store

log = logging.getLogger(__name__)

# These feed columns are optional because only the corporate action analyses read them.
_OPTIONAL_FEED_COLUMNS = ("dividends", "stock_splits")


def parquet_path(data_dir: str, table: Table) -> str:
    return f"{data_dir.rstrip('/')}/{table.name}.parquet"


def has_table(spark: SparkSession, data_dir: str, table: Table) -> bool:
    is_stored = Store(spark, data_dir)[table].exists
    return is_stored or HadoopFolder(spark, data_dir).has(f"{table.name}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from a data directory with its declared schema."""
    stored = Store(spark, data_dir)[table]
    paths = stored.folders if stored.exists else [parquet_path(data_dir, table)]
    # recurring_revenue is a bigint until migrated, so infer this table's schema from the files.
    if table is OPERATING_METRICS and not stored.exists:
        return spark.read.parquet(*paths)
    return spark.read.schema(to_ddl({**table.columns, **stored.columns})).parquet(
        *paths
    )


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def read_tables_as_dict(
    spark: SparkSession, data_dir: str, tables: Iterable[Table]
) -> dict[Table, DataFrame]:
    return {table: read_table(spark, data_dir, table) for table in tables}


def read_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged files with at least one partition per core, for parallel parsing."""
    return ensure_min_partitions(read_table(spark, data_dir, STAGED_FILES))


def read_statement_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the statement feed with at least one partition per core, for per-cell processing."""
    return ensure_min_partitions(read_table(spark, data_dir, STATEMENT_FEED))


def read_feed(spark: SparkSession, data_dir: str, feed: Table) -> DataFrame:
    """Read a vendor feed with its declared schema, dropping extra columns.

    Raise if a required column is missing: Spark would read it as nulls, which a load would persist.
    """
    stored = Store(spark, data_dir)[feed]
    actual_columns = (
        stored if stored.exists else spark.read.parquet(parquet_path(data_dir, feed))
    ).columns
    missing = [
        col
        for col in feed.columns
        if col not in (*actual_columns, *_OPTIONAL_FEED_COLUMNS)
    ]
    if missing:
        raise ValueError(
            f"{feed.name} lacks the required columns {', '.join(missing)}."
        )
    return read_table(spark, data_dir, feed)


def shallow_clone_tables(store: Store, data_dir: str, tables: Iterable[Table]) -> None:
    """Shallow clone tables from a data directory into a store.

    The store references the source files in place, so no data is copied or modified.
    """
    source_store = Store(store.spark, data_dir)

    def clone_table(table: Table | str) -> None:
        source_table = source_store[table]
        if source_table.exists:
            store[table].commit(
                source_table.folders, source_table.columns, source_table.progress
            )
        else:
            store[table].adopt(parquet_path(data_dir, table))

    run_concurrently(store.spark, clone_table, tables)
    # The tables' progress metadata references the file report to track loaded files.
    if source_store[FILE_REPORT].exists and not store[FILE_REPORT].exists:
        clone_table(FILE_REPORT)


def create_scratch_store(spark: SparkSession, data_dir: str, *tables: Table) -> Store:
    """Create a scratch store seeded with shallow clones of the given tables from ``data_dir``."""
    store = Store(spark, new_scratch_path(spark, "store"))
    shallow_clone_tables(store, data_dir, tables)
    log.info("Tables and reports are written to %s.", store.root)
    return store


def combine_data_dirs(
    spark: SparkSession, data_dirs: Sequence[str], staging_dir: str | None = None
) -> str:
    """Combine data directories into one, adding any staging folder as the staged files table.

    If a table exists in several sources, the first takes precedence.
    """
    if len(data_dirs) == 1 and not staging_dir:
        return data_dirs[0]
    store = Store(spark, new_scratch_path(spark, "data"))
    if staging_dir:
        store[STAGED_FILES].append(StagingFolder(spark, staging_dir).files())
    for data_dir in data_dirs:
        missing = [table for table in ALL_TABLES if not store[table].exists]
        shallow_clone_tables(
            store, data_dir, [t for t in missing if has_table(spark, data_dir, t)]
        )
    return store.root
