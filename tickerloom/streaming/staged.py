"""Load staged runs as they arrive."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from tickerloom.jobs.load import load_runs
from tickerloom.schema import STAGED_FILES
from tickerloom.sources.store import Store
from tickerloom.streaming.runner import MicroBatch, read_landing_stream, start


def start_staged_load(
    store: Store,
    landing_dir: str,
    *,
    every: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Start a stream that applies the strict batch load to incoming runs, atomically per batch.

    Tables track their committed files, so replaying a batch is idempotent, even for rows with
    null keys. Failed loads are logged, and their files are listed in the load's file report.
    """

    def process_batch(batch: MicroBatch) -> None:
        load_runs(store, batch.rows)

    files = read_landing_stream(store.spark, landing_dir, STAGED_FILES, max_files)
    return start(store, "staged_load", files, process_batch, every)
