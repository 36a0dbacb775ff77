"""Partitioned tables whose upserts read and rewrite only the affected partitions.

This is Spark's dynamic partition overwrite, made atomic by the store's commit. The table
always holds one current row per key, so readers do not need to deduplicate.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame

from tickerloom.schema import to_ddl
from tickerloom.sources.folder import HadoopFolder
from tickerloom.sources.store import StoredTable

DEFAULT_BUCKETS = 8

_PARTITION_COLUMN = "partition"
_BUCKET_COUNT_KEY = "ticker buckets"


def is_partitioned(table: StoredTable) -> bool:
    """Return whether the table is partitioned, in which case its folders must not be merged."""
    return _BUCKET_COUNT_KEY in table.progress


class PartitionedTable:
    """A table partitioned by ticker hash and, optionally, by the year of ``date_column``.

    The number of ``buckets`` is fixed when the table is first written. Choose it so that a
    partition holds about 100 MB.
    """

    def __init__(
        self,
        table: StoredTable,
        key: Sequence[str],
        date_column: str | None = None,
        buckets: int = DEFAULT_BUCKETS,
    ):
        self.table = table
        self._key = list(key)
        self._buckets = table.progress.get(_BUCKET_COUNT_KEY, buckets)
        year = f"year({date_column})" if date_column else "0"
        self._partition = (
            f"{year} * {self._buckets}L + pmod(xxhash64(ticker), {self._buckets})"
        )

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the IDs of the partitions that the rows of ``df`` map to."""
        return {
            partition
            for (partition,) in df.selectExpr(self._partition).distinct().collect()
        }

    def read(self, partitions: Collection[int]) -> DataFrame:
        """Read the given partitions, pruning the others before file listing."""
        reader = self.table.spark.read.schema(to_ddl(self.table.columns))
        return reader.parquet(*self._folders(partitions))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``, which must have one row per key."""
        self._overwrite(self.table.folders, df, {})

    def merge(
        self,
        df: DataFrame,
        partitions: Collection[int],
        progress: Mapping[str, int] | None = None,
    ) -> None:
        """Upsert ``df`` in one commit. Rows must be unique by key and all in ``partitions``."""
        if old_paths := self._folders(partitions):
            df = self.read(partitions).join(df, self._key, "left_anti").unionByName(df)
        self._overwrite(old_paths, df, progress or {})

    def _overwrite(
        self, old_paths: list[str], df: DataFrame, progress: Mapping[str, int]
    ) -> None:
        output_df = df.selectExpr("*", f"{self._partition} AS {_PARTITION_COLUMN}")
        folder = self.table.write(
            output_df.hint("rebalance", _PARTITION_COLUMN), [_PARTITION_COLUMN]
        )
        names = HadoopFolder(df.sparkSession, folder).names()
        new_paths = [
            f"{folder}/{name}" for name in names if name.startswith(_PARTITION_COLUMN)
        ]
        progress = {**progress, _BUCKET_COUNT_KEY: self._buckets}
        if self.table.exists:
            self.table.substitute(old_paths, new_paths, progress)
        else:
            self.table.commit(new_paths, dict(df.dtypes), progress)

    def _folders(self, partitions: Collection[int]) -> list[str]:
        return [
            path
            for path in self.table.folders
            if int(path.rpartition("=")[2]) in partitions
        ]
