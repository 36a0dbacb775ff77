"""Per-company revenue models: an annual growth trend and a seasonal quarterly forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickerloom.functions.dates import month_number
from tickerloom.functions.numbers import quantile
from tickerloom.functions.sql import aliased_columns
from tickerloom.plans.fundamentals import DAYS_PER_YEAR, MIN_SPAN_DAYS
from tickerloom.plans.reports import filter_company_periods


def revenue_trend_fit(income: DataFrame, min_periods: int = 3) -> DataFrame:
    """Fit a least-squares line to each company's log annual revenue and project it a year ahead."""
    trends_df = (
        filter_company_periods(income)
        .filter("revenue > 0")
        .selectExpr("*", "unix_date(period_date) AS day", "ln(revenue) AS level")
        .groupBy("ticker")
        .agg(
            *aliased_columns(
                period_count="count(*)",
                last_date="max(period_date)",
                span_days="max(day) - min(day)",
                daily_growth="regr_slope(level, day)",
                mean_level="avg(level)",
                days_past_mean="max(day) - avg(day)",
            )
        )
    )
    last_level = "mean_level + daily_growth * days_past_mean"
    yearly_growth = f"daily_growth * {DAYS_PER_YEAR}D"
    has_enough_history = (
        f"period_count >= {min_periods:d} AND span_days >= {MIN_SPAN_DAYS}"
    )
    return trends_df.filter(has_enough_history).selectExpr(
        "ticker",
        "period_count",
        "last_date",
        f"exp({yearly_growth}) AS growth_factor",
        f"exp({last_level}) AS trend_revenue",
        f"exp({last_level} + {yearly_growth}) AS next_year_revenue",
    )


def quarterly_revenue_backtest(income: DataFrame, min_history: int = 12) -> DataFrame:
    """Forecast each company's latest quarter from earlier ones, returning forecast and actual.

    Revenue is modeled as a seasonal random walk. The forecast is the last known quarter's revenue
    times the company's median growth factor between the same two months in earlier years. If there
    is no such year, its median monthly growth is used. Medians are robust to unit errors.
    """
    date_desc_window = "PARTITION BY ticker ORDER BY period_date DESC"
    quarters_df = (
        filter_company_periods(income, "quarterly")
        .filter("revenue > 0")
        .selectExpr(
            "*", f"{month_number('period_date')} AS month_no", "ln(revenue) AS level"
        )
        .selectExpr(
            "*",
            f"row_number() OVER ({date_desc_window}) - 1 AS age",
            f"first(month_no) OVER ({date_desc_window}) - month_no AS months_ago",
            f"""try_divide(level - lead(level) OVER ({date_desc_window}),
                           month_no - lead(month_no) OVER ({date_desc_window})) AS monthly_growth""",
        )
    )
    # Age 0 is the held-out quarter. The model uses only its date.
    histories_df = (
        quarters_df.groupBy("ticker")
        .agg(
            *aliased_columns(
                period_date="max(period_date)",
                history_count="count_if(age > 0)",
                actual_revenue="max(revenue) FILTER (WHERE age = 0)",
                naive_revenue="max(revenue) FILTER (WHERE age = 1)",
                horizon="max(months_ago) FILTER (WHERE age = 1)",
                drift="median(monthly_growth) FILTER (WHERE age > 0)",
                history="collect_list(struct(months_ago, level)) FILTER (WHERE age > 0)",
            )
        )
        .filter(f"history_count >= {min_history:d}")
    )
    seasonal_steps = """sort_array(flatten(transform(
        filter(history, later -> later.months_ago % 12 = 0),
        later -> transform(
            filter(history, earlier -> earlier.months_ago = later.months_ago + horizon),
            earlier -> later.level - earlier.level))))"""
    median_step = quantile("steps", 0.5)
    return histories_df.selectExpr("*", f"{seasonal_steps} AS steps").selectExpr(
        "ticker",
        "period_date",
        "history_count",
        "actual_revenue",
        "naive_revenue",
        f"naive_revenue * exp(coalesce({median_step}, drift * horizon, 0D)) AS forecast_revenue",
    )


def compute_backtest_errors(backtest: DataFrame) -> DataFrame:
    """Return one row with the median absolute log errors of the model and the naive forecast."""

    def median_error(forecast_column: str) -> str:
        return (
            f"percentile_approx(abs(ln({forecast_column}) - ln(actual_revenue)), 0.5)"
        )

    return backtest.agg(
        *aliased_columns(
            forecast_count="count(*)",
            model_error=median_error("forecast_revenue"),
            naive_error=median_error("naive_revenue"),
        )
    )
