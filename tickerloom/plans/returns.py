"""Daily returns and the risk measures derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, product

from tickerloom.functions.sql import aliased_columns
from tickerloom.operators.smoothing import with_exponential_mean
from tickerloom.plans.prices import DAILY_WINDOW, filter_positive_closes

TRADING_DAYS_PER_YEAR = 252

_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000
# Relative tolerance below which a spread in returns is treated as floating-point error.
_ROUNDING_TOLERANCE = 1e-13


def daily_returns(prices: DataFrame) -> DataFrame:
    """Compute simple returns between a ticker's consecutive positive closes, regardless of gaps."""
    # Whole cents convert to doubles exactly, so equal price ratios give equal returns.
    closes = filter_positive_closes(prices).selectExpr(
        "ticker", "date", "double(close * 100) AS cents"
    )
    return closes.selectExpr(
        "ticker",
        "date",
        f"cents / lag(cents) OVER ({DAILY_WINDOW}) - 1 AS daily_return",
    ).filter("daily_return IS NOT NULL")


def return_volatility(prices: DataFrame) -> DataFrame:
    """Compute annualised volatility and best and worst returns per company and calendar year."""
    return (
        daily_returns(prices)
        .groupBy("ticker", *aliased_columns(calendar_year="year(date)"))
        .agg(
            *aliased_columns(
                return_days="count(*)",
                best_return="max(daily_return)",
                worst_return="min(daily_return)",
                volatility=f"stddev_samp(daily_return) * sqrt({TRADING_DAYS_PER_YEAR})",
            )
        )
    )


def weighted_volatility(prices: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute annualised EWMA volatility per day, with ``decay`` applied to squared returns."""
    squared_returns = daily_returns(prices).selectExpr(
        "*", "daily_return * daily_return AS square"
    )
    return with_exponential_mean(
        squared_returns,
        key="ticker",
        time="date",
        value="square",
        name="variance",
        decay=decay,
    ).selectExpr(
        "ticker",
        "date",
        "daily_return",
        f"sqrt({TRADING_DAYS_PER_YEAR} * variance) AS volatility",
    )


def approx_return_quantiles(prices: DataFrame) -> DataFrame:
    """Estimate the median and tail quantiles of all companies' daily returns per calendar year."""
    probabilities = ", ".join(map(str, _QUANTILES.values()))
    quantiles = (
        f"percentile_approx(daily_return, array({probabilities}), {_QUANTILE_ACCURACY})"
    )
    return (
        daily_returns(prices)
        .groupBy(*aliased_columns(calendar_year="year(date)"))
        .agg(*aliased_columns(return_count="count(*)", estimates=quantiles))
        .selectExpr(
            "calendar_year",
            "return_count",
            *(f"estimates[{index}] AS {name}" for index, name in enumerate(_QUANTILES)),
        )
    )


def business_model_index(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Build an equal-weighted daily price index per business model, with a base of 100."""
    daily_factors = (
        daily_returns(prices)
        .join(companies, "ticker")
        .groupBy("business_model", "date")
        .agg(
            *aliased_columns(
                member_count="count(*)", daily_factor="1 + avg(daily_return)"
            )
        )
    )
    # Each window partition has one row per day, regardless of the number of companies.
    window = Window.partitionBy("business_model").orderBy("date")
    return daily_factors.withColumn(
        "index_level", product("daily_factor").over(window) * 100
    )


def sector_beta(prices: DataFrame, min_pairs: int = 30) -> DataFrame:
    """Compute each company's beta and correlation against the mean return of all the others."""
    returns = daily_returns(prices)
    daily_totals = (
        returns.groupBy("date")
        .agg(*aliased_columns(day_total="sum(daily_return)", others="count(*) - 1"))
        .filter("others > 0")
    )
    moments = (
        # Safe to broadcast: one row per calendar day, regardless of the number of companies.
        returns.join(broadcast(daily_totals), "date")
        .selectExpr(
            "ticker", "daily_return AS own", "(day_total - own) / others AS sector"
        )
        .groupBy("ticker")
        .agg(
            *aliased_columns(
                pair_count="count(*)",
                covariance="covar_pop(own, sector)",
                own_variance="var_pop(own)",
                sector_variance="var_pop(sector)",
                own_moves="max(own) > min(own)",
                sector_moves=(
                    f"max(sector) - min(sector) > {_ROUNDING_TOLERANCE} * max(abs(own) + abs(sector))"
                ),
            )
        )
    )
    return moments.filter(f"pair_count >= {min_pairs:d}").selectExpr(
        "ticker",
        "pair_count",
        "IF(sector_moves, IF(own_moves, covariance / sector_variance, 0D), NULL) AS beta",
        """IF(sector_moves AND own_moves, covariance / sqrt(own_variance * sector_variance), NULL)
           AS correlation""",
    )
