"""Flag bad ticks and unadjusted splits by iterative sigma clipping."""

from __future__ import annotations

import itertools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tickerloom.functions.sql import aliased_columns
from tickerloom.plans.returns import daily_returns


def return_outlier_clipping(
    prices: DataFrame, sigma_threshold: float = 4.0
) -> DataFrame:
    """Find each company's outlier returns, with the iteration that flagged them as ``round_no``.

    An extreme return inflates the standard deviation and masks milder outliers, so clipping repeats
    on the remaining values until nothing is flagged. A company has at most one return per day, so
    its history is bounded. All its iterations run in one task and need no further shuffle.
    """
    histories_df = (
        daily_returns(prices)
        .groupBy("ticker")
        .agg(
            *aliased_columns(
                history="sort_array(collect_list(struct(date, daily_return)))"
            )
        )
    )
    return (
        histories_df.withColumn(
            "passes", _make_clipping_udf(sigma_threshold)("history.daily_return")
        )
        .selectExpr(
            "ticker", "inline_outer(arrays_zip(history, passes)) AS (entry, round_no)"
        )
        .filter("round_no > 0")
        .selectExpr("ticker", "entry.*", "round_no")
    )


def _make_clipping_udf(sigma_threshold: float) -> Callable:
    """Build a vectorized UDF that maps each array element to the iteration that flags it, or 0."""

    def clip(series: pa.Array) -> pa.Array:
        values = series.flatten().to_numpy()
        lengths = series.value_lengths().to_numpy()
        series_ids = np.repeat(np.arange(len(series)), lengths)
        clip_iterations = np.zeros(len(values), dtype=np.int32)

        active_indices = np.arange(len(values))
        for iteration in itertools.count(1):
            if not active_indices.size:
                break
            starts = np.flatnonzero(np.diff(series_ids[active_indices], prepend=-1))
            counts = np.diff(starts, append=active_indices.size)
            # Subtract each series' first value so a constant series has exactly zero deviation.
            shifted = values[active_indices] - np.repeat(
                values[active_indices[starts]], counts
            )
            residuals = shifted - np.repeat(
                np.add.reduceat(shifted, starts) / counts, counts
            )
            stddevs = np.sqrt(
                np.add.reduceat(residuals**2, starts) / np.maximum(counts - 1, 1)
            )
            is_outlier = np.abs(residuals) > sigma_threshold * np.repeat(
                stddevs, counts
            )
            clip_iterations[active_indices[is_outlier]] = iteration
            active_indices = active_indices[
                ~is_outlier
                & np.repeat(np.logical_or.reduceat(is_outlier, starts), counts)
            ]
        return pa.ListArray.from_arrays(
            np.concatenate([[0], lengths.cumsum()]), clip_iterations
        )

    return arrow_udf(clip, "array<int>")
