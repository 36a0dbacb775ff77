"""As-of join: match each row to the latest lookup row at or before its timestamp."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tickerloom.operators.keyed import union_all


def asof_join(
    df: DataFrame, lookups: Mapping[str, DataFrame], key: str, time: str
) -> DataFrame:
    """Add one struct column per lookup, holding its row for the same key as of ``time``.

    The match is the latest row at or before that time, or null if there is none. Each lookup must
    contain the ``key`` and ``time`` columns and be unique on them. Rows with a null key are dropped.

    All inputs are unioned and sorted in one shuffle, which avoids the fan-out of a range join. One
    task processes all rows for a key, so use this for calendar data, not for unbounded event logs.
    """
    combined_df = union_all(
        [
            df.selectExpr("*", "true AS _is_input"),
            *(
                lookup_df.selectExpr(
                    key, time, f"struct(*) AS {name}", "false AS _is_input"
                )
                for name, lookup_df in lookups.items()
            ),
        ]
    ).filter(f"{key} IS NOT NULL")
    running_window = (
        f"PARTITION BY {key} ORDER BY {time}, _is_input "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    )
    match_exprs = [
        f"last({name}, true) OVER ({running_window}) AS {name}" for name in lookups
    ]
    matched_df = combined_df.selectExpr(*df.columns, *match_exprs, "_is_input")
    return matched_df.filter("_is_input").drop("_is_input")
