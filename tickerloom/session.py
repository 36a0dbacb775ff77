"""Spark session setup, shared scratch storage and concurrent job submission."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tickerloom.sources.folder import HadoopFolder

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 8

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Mitigate ticker skew in joins, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Feed rows are highly compressible, so a single megabyte takes seconds to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # The JVM does not JIT-compile larger methods, and casting staged rows can exceed this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streams reuse the same plans in every micro-batch and overflow the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state never expires, so keep it on disk and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording Python call sites costs several JVM round trips for every column built.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The tuning does not affect results."""
    builder = SparkSession.builder.appName("tickerloom")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach.

    Where that is unset, the session's warehouse serves, unless it is one machine's of a cluster.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        shared_dir = HadoopFolder(spark, spark.conf.get("spark.sql.warehouse.dir")).uri
        if shared_dir.startswith("file:") and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
    return f"{shared_dir.rstrip('/')}/tickerloom-scratch/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, prefix: str, partition_by: str | None = None
) -> DataFrame:
    """Write a DataFrame to a scratch table that survives executor loss, and read it back."""
    return ScratchSpace(df.sparkSession).materialize(df, prefix, partition_by)


class ScratchSpace:
    """Tracks a job's scratch tables. As a context manager, deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: list[str] = []

    def materialize(
        self, df: DataFrame, prefix: str, partition_by: str | None = None
    ) -> DataFrame:
        """Write a DataFrame to a new scratch table and read it back."""
        path = new_scratch_path(self._spark, prefix)
        df.write.parquet(path, partitionBy=partition_by)
        self._made.append(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def release(self, keep_latest: int = 0) -> None:
        """Delete all but the newest ``keep_latest`` tables. They must no longer be in use."""
        while len(self._made) > keep_latest:
            path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(
                self._made.pop(0)
            )
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
                path, True
            )

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release()


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the DataFrame has fewer partitions.

    Useful when rows are expensive to process, such as whole files. Large scans are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so that short stages share the cluster."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
