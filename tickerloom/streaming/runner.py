"""Write file streams to store tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickerloom.schema import Table
from tickerloom.session import ScratchSpace
from tickerloom.sources.partitioned import PartitionedTable
from tickerloom.sources.store import Store, StoredTable


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one micro-batch, with idempotent write methods.

    Spark replays the last batch after a crash. Each table commits the batch ID atomically with
    its rows, so a replay writes only to tables that have not yet committed that batch.
    """

    stream: str
    number: int
    rows: DataFrame
    scratch: ScratchSpace

    def hold(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` for reuse in this batch, as required for streaming aggregates."""
        return self.scratch.materialize(rows, "batch")

    def append(
        self,
        table: StoredTable,
        rows: DataFrame,
        progress: Mapping[str, int] | None = None,
    ) -> None:
        if self._is_new_to(table):
            table.append(rows, {**(progress or {}), self.stream: self.number})

    def replace(self, table: StoredTable, rows: DataFrame) -> None:
        if self._is_new_to(table):
            table.replace(rows, {self.stream: self.number})

    def merge(
        self, target: PartitionedTable, rows: DataFrame, partitions: Collection[int]
    ) -> None:
        if self._is_new_to(target.table):
            target.merge(self.hold(rows), partitions, {self.stream: self.number})

    def _is_new_to(self, table: StoredTable) -> bool:
        return table.progress.get(self.stream, -1) < self.number


def read_landing_stream(
    spark: SparkSession, landing_dir: str, table: Table, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files from a landing directory using the table's declared schema.

    By default a batch reads all available files, so files moved in as one subdirectory are
    processed together. ``max_files`` limits the number of files per batch, oldest first, and
    leaves the rest for later batches.
    """
    options = {"maxFilesPerTrigger": max_files} if max_files else {}
    reader = spark.readStream.schema(table.ddl).options(**options)
    return reader.parquet(landing_dir, recursiveFileLookup=True)


def start(
    store: Store,
    name: str,
    rows: DataFrame,
    batch_handler: Callable[[MicroBatch], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume a streaming query, with its checkpoint under the store root.

    By default the query processes all available data and stops. If ``every`` is set (for example,
    ``"1 minute"``), it keeps running with that trigger interval.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs are scoped to a checkpoint, and the query ID has the same lifetime as the checkpoint.
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with ScratchSpace(store.spark) as scratch:
            batch_handler(MicroBatch(f"{name} {query_id}", batch_id, batch_df, scratch))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        rows.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .option("checkpointLocation", f"{store.root}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )
