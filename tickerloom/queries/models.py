"""Statistical and ML model queries over stock returns and financial statements."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tickerloom.models import anomalies, clusters, comovement, loss, outliers, revenue
from tickerloom.queries import duckdb_terms as duck
from tickerloom.schema import BALANCE, COMPANIES, INCOME, PRICES, STATEMENT_TABLES
from tickerloom.session import materialize, new_scratch_path
from tickerloom.sources.tables import (
    read_tables_as_dict,
    read_statement_feed,
    read_table,
    read_tables,
)

log = logging.getLogger(__name__)


def comoving_pairs(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Find pairs of companies with correlated stock returns in the given year."""
    return comovement.comoving_pairs(read_table(spark, data_dir, PRICES), year)


def common_return_factor(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Compute the dominant factor in a year's returns and each company's exposure to it."""
    return comovement.common_return_factor(read_table(spark, data_dir, PRICES), year)


def return_outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect per-company return outliers that suggest a bad tick or a stock split."""
    return outliers.return_outlier_clipping(read_table(spark, data_dir, PRICES))


def peer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies into four clusters by their latest margins and leverage."""
    return clusters.peer_clusters(*read_tables(spark, data_dir, INCOME, BALANCE))


def revenue_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a growth trend to each company's annual revenue and project it one year ahead."""
    return revenue.revenue_trend_fit(read_table(spark, data_dir, INCOME))


REVENUE_TREND_FIT_SQL = f"""
SELECT ticker, count(*) AS period_count, max(period_date) AS last_date,
    exp(regr_slope(y, t)) AS growth_factor, exp(regr_intercept(y, t)) AS trend_revenue,
    exp(regr_intercept(y, t) + regr_slope(y, t)) AS next_year_revenue
FROM (
    SELECT *, ln(revenue::DOUBLE) AS y,
        (period_date - max(period_date) OVER (PARTITION BY ticker)) / 365.25::DOUBLE AS t
    FROM income_statements WHERE {duck.IS_ANNUAL} AND revenue > 0)
GROUP BY ticker HAVING period_count >= 3 AND last_date - min(period_date) >= 360"""


def quarterly_revenue_forecast(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Backtest a seasonal revenue forecast on each company's latest quarter.

    Median errors are written to the ``quality`` table in the new directory ``model_path``.
    """
    income = read_table(spark, data_dir, INCOME)
    backtest = materialize(
        revenue.quarterly_revenue_backtest(income), "revenue-backtest"
    )
    errors_path = (
        f"{model_path or new_scratch_path(spark, 'revenue-forecast')}/{loss.QUALITY}"
    )
    revenue.compute_backtest_errors(backtest).write.parquet(errors_path)
    log.info(
        "Saved the median errors to %s: %s",
        errors_path,
        spark.read.parquet(errors_path).first(),
    )
    return backtest


def next_year_loss_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train, save and evaluate a model, and return each company's next-year loss probability.

    The model and the ``quality`` table are written to the new directory ``model_path``.
    """
    statements = read_tables(spark, data_dir, *STATEMENT_TABLES)
    path = model_path or new_scratch_path(spark, "loss-model")
    predictions, _ = loss.next_year_loss_model(*statements, path)
    return predictions


def statement_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores for newly fetched figures, relative to the company and its peers."""
    return anomalies.statement_anomaly_scores(
        read_statement_feed(spark, data_dir),
        read_tables_as_dict(spark, data_dir, STATEMENT_TABLES),
        read_table(spark, data_dir, COMPANIES),
    )
