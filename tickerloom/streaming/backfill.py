"""Backfill a streaming job by replaying historical feeds."""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickerloom.schema import PRICE_FEED, STAGED_FILES, STATEMENT_FEED, Table
from tickerloom.session import run_concurrently
from tickerloom.sources.folder import HadoopFolder
from tickerloom.sources.tables import read_table

_ARRIVAL_ORDER_EXPRS = {
    PRICE_FEED: "bar_id",
    STATEMENT_FEED: "line_id",
    STAGED_FILES: "unix_date(run_date)",
}


@dataclass(frozen=True)
class FeedReplay:
    """A historical feed and the landing directory it is replayed into."""

    rows: DataFrame
    arrival: str
    """Integer SQL expression for arrival order. Rows with equal values go in the same batch."""
    landing_dir: str


def build_feed_replay(
    spark: SparkSession, data_dir: str, table: Table, landing_dir: str
) -> FeedReplay:
    """Build a replay of a feed in arrival order, or of staged files in run date order."""
    return FeedReplay(
        read_table(spark, data_dir, table), _ARRIVAL_ORDER_EXPRS[table], landing_dir
    )


def backfill(
    replays: Sequence[FeedReplay],
    start_query: Callable[[], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Replay all rows, unchanged and in arrival order, in batches of roughly equal size.

    After each batch lands, the query resumes from its checkpoint, processes the batch and stops.
    """
    spark = replays[0].rows.sparkSession
    batch_names = [
        f"delivery-{index}-{uuid.uuid4().hex}" for index in range(num_batches)
    ]

    def stage_batches(replay: FeedReplay) -> None:
        # The streaming file source ignores subfolders whose names start with an underscore.
        temp_paths = (f"{replay.landing_dir}/_{name}" for name in batch_names)
        df_by_path = dict(
            zip(temp_paths, _split_into_batches(replay, num_batches), strict=True)
        )
        run_concurrently(
            spark, lambda path: df_by_path[path].write.parquet(path), df_by_path
        )

    run_concurrently(spark, stage_batches, replays)
    for name in batch_names:
        for replay in replays:
            HadoopFolder(spark, replay.landing_dir).publish(f"_{name}", name)
        query = start_query()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def _split_into_batches(replay: FeedReplay, num_batches: int) -> list[DataFrame]:
    df, arrival = replay.rows, replay.arrival
    if num_batches < 2:
        return [df]
    percentiles = ", ".join(
        f"{index / num_batches}D" for index in range(1, num_batches)
    )
    bounds = df.selectExpr(
        f"percentile_approx({arrival}, array({percentiles}), 100)"
    ).first()[0]
    bounds = bounds or [0] * (num_batches - 1)
    return [
        df.filter(f"{arrival} <= {bounds[0]}"),
        *(
            df.filter(f"{arrival} > {a} AND {arrival} <= {b}")
            for a, b in itertools.pairwise(bounds)
        ),
        df.filter(f"{arrival} > {bounds[-1]}"),
    ]
