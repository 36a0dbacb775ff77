"""Find co-moving stocks and the leading common factor in a year's daily returns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tickerloom.functions.dates import date_literal
from tickerloom.functions.numbers import clamp
from tickerloom.functions.sql import aliased_columns
from tickerloom.operators.leading_factor import with_leading_factor
from tickerloom.operators.similarity import find_similar_pairs
from tickerloom.plans.prices import filter_positive_closes
from tickerloom.plans.returns import daily_returns
from tickerloom.session import materialize

VECTOR_DIMENSIONS = 366


def build_return_vectors(
    prices: DataFrame, year: int, min_returns: int = 60, max_abs_return: float = 0.2
) -> DataFrame:
    """Build a zero-filled ``vector`` of returns by day of year for each ticker with enough returns.

    Returns are clamped so that one bad tick or split does not dominate a similarity score.
    """
    closes_df = filter_positive_closes(prices)
    first_day = date_literal(date(year, 1, 1))
    last_day = date_literal(date(year, 12, 31))
    # Only each ticker's last close before the year is needed, so aggregate to minimize the shuffle.
    prior_close_df = (
        closes_df.filter(f"date < {first_day}")
        .groupBy("ticker")
        .agg(*aliased_columns(date="max(date)", close="max_by(close, date)"))
    )
    year_closes_df = closes_df.filter(f"date BETWEEN {first_day} AND {last_day}")

    entry = f"struct(dayofyear(date) AS day, {clamp('daily_return', max_abs_return)} AS value)"
    zeros_before = (
        "array_repeat(0D, entry.day - coalesce(get(entries, place - 1).day, 0) - 1)"
    )
    padded_entries = f"transform(entries, (entry, place) -> array_append({zeros_before}, entry.value))"
    zeros_after = f"array_repeat(0D, {VECTOR_DIMENSIONS} - element_at(entries, -1).day)"
    return (
        daily_returns(year_closes_df.unionByName(prior_close_df))
        .groupBy("ticker")
        .agg(
            *aliased_columns(
                return_days="count(*)",
                moves="bool_or(daily_return <> 0)",
                entries=f"sort_array(collect_list({entry}))",
            )
        )
        .filter(f"moves AND return_days >= {min_returns:d}")
        .selectExpr(
            "ticker",
            "return_days",
            f"concat(flatten({padded_entries}), {zeros_after}) AS vector",
        )
    )


def comoving_pairs(prices: DataFrame, year: int, threshold: float = 0.6) -> DataFrame:
    """Find ticker pairs whose return vectors have a cosine similarity of at least ``threshold``.

    There are no false positives, but about 3% of the pairs closest to the threshold are missed.
    """
    vectors_df = build_return_vectors(prices, year).selectExpr(
        "ticker AS key", "vector"
    )
    return find_similar_pairs(vectors_df, VECTOR_DIMENSIONS, threshold).toDF(
        "ticker_a", "ticker_b", "similarity"
    )


def common_return_factor(prices: DataFrame, year: int) -> DataFrame:
    """Return each ticker's loading on the leading factor and the share of variation it explains."""
    vectors_df = materialize(build_return_vectors(prices, year), "return-vectors")
    return with_leading_factor(vectors_df, VECTOR_DIMENSIONS).drop("vector")
