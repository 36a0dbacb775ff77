"""Exponentially weighted moving average (EWMA) using window sums instead of a row-by-row loop."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

# Terms are scaled up by at most this power of ten, well below the overflow limit for doubles.
_MAX_SCALE_DIGITS = 150


def with_exponential_mean(
    df: DataFrame, key: str, time: str, value: str, name: str, decay: float
) -> DataFrame:
    """Add EWMA column ``name``: the first value, then ``decay * previous + (1 - decay) * value``.

    Dividing step *n* by ``decay ** n`` turns the recurrence into a running sum. That would overflow
    on a long series, so the sum restarts in segments and each segment carries over the decayed
    result of all earlier ones. History is never truncated. One task processes all rows for a key.
    """
    if not 0 < decay < 1:
        raise ValueError("The decay must lie strictly between 0 and 1.")
    segment_size = max(1, int(_MAX_SCALE_DIGITS / -math.log10(decay)))

    series_window = f"PARTITION BY {key} ORDER BY {time}"
    segment_window = (
        f"PARTITION BY {key}, _stretch ORDER BY _step ROWS UNBOUNDED PRECEDING"
    )
    preceding_window = (
        f"PARTITION BY {key} ORDER BY _stretch, _step "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    weight = f"IF(_step = 0, 1D, 1D - {decay}D)"
    segment_result = f"IF(_step % {segment_size} = {segment_size - 1}, _own, NULL)"
    carryover = f"aggregate(_earlier, 0D, (total, result) -> total * {decay**segment_size}D + result)"
    return (
        df.selectExpr("*", f"row_number() OVER ({series_window}) - 1 AS _step")
        .selectExpr(
            "*",
            f"_step div {segment_size} AS _stretch",
            f"pow({decay}D, _step % {segment_size}) AS _scale",
        )
        .selectExpr(
            "*",
            f"_scale * sum({weight} * {value} / _scale) OVER ({segment_window}) AS _own",
        )
        .selectExpr(
            "*", f"collect_list({segment_result}) OVER ({preceding_window}) AS _earlier"
        )
        .selectExpr(*df.columns, f"_own + {decay}D * _scale * {carryover} AS {name}")
    )
