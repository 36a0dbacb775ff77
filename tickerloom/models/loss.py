"""A logistic regression for the probability that a company reports a loss next year."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass
from datetime import date

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame

from tickerloom.functions.dates import date_literal
from tickerloom.functions.numbers import safe_divide
from tickerloom.functions.sql import aliased_columns
from tickerloom.plans.reports import filter_company_periods
from tickerloom.session import materialize

log = logging.getLogger(__name__)

TEST_FROM = date(2023, 1, 1)
QUALITY = "quality"

_QUALITY_SCHEMA = "test_rows bigint, squared_error double, base_rate_squared_error double, area_under_roc double"
_BY_DATE = "PARTITION BY ticker ORDER BY period_date"
_PENALTY = 0.02
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-4


def _bounded_ratio(numerator: str, denominator: str, steepness: int) -> str:
    """Map a ratio into [-1, 1] with tanh, so that one outlier cannot dominate the fit."""
    return f"tanh({steepness} * {safe_divide(numerator, denominator)})"


_NET_MARGIN = _bounded_ratio("net_income", "revenue", 5)
_DEBT_RATIO = _bounded_ratio("total_debt", "total_assets", 1)

# Missing margins are imputed with the net margin, which every scored row has.
FEATURES = {
    "net_margin": _NET_MARGIN,
    "net_margin_sign": _bounded_ratio("net_income", "revenue", 25),
    "past_net_margin": f"avg({_NET_MARGIN}) OVER ({_BY_DATE})",
    "operating_margin": f"coalesce({_bounded_ratio('operating_income', 'revenue', 5)}, {_NET_MARGIN})",
    "cash_margin": f"coalesce({_bounded_ratio('free_cash_flow', 'revenue', 5)}, {_NET_MARGIN})",
    "debt_ratio": f"coalesce({_DEBT_RATIO}, 0D)",
    "debt_unknown": f"IF({_DEBT_RATIO} IS NULL, 1D, 0D)",
}


@dataclass(frozen=True)
class Quality:
    """Model metrics on the test set. A metric is None if it is undefined for the data."""

    test_rows: int
    squared_error: float | None
    base_rate_squared_error: float | None
    area_under_roc: float | None


def next_year_loss_model(
    income: DataFrame,
    balance: DataFrame,
    cash_flows: DataFrame,
    model_path: str,
    test_from: date = TEST_FROM,
) -> tuple[DataFrame, Quality]:
    """Fit on outcomes dated before ``test_from``, save the model, and score every company year.

    Evaluation metrics are saved as the one-row table ``QUALITY`` in the model directory.
    """
    company_years_df = materialize(
        company_years(income, balance, cash_flows, test_from), "company-years"
    )
    model = fit(company_years_df.filter("split = 'train'"))
    model.save(model_path)
    predictions_df = score(model, company_years_df)
    metrics = evaluate(predictions_df)
    metrics_table = pa.Table.from_pylist([asdict(metrics)])
    predictions_df.sparkSession.createDataFrame(
        metrics_table, _QUALITY_SCHEMA
    ).write.parquet(f"{model_path}/{QUALITY}")
    log.info("Saved the loss model to %s. %s", model_path, metrics)
    return predictions_df, metrics


def company_years(
    income: DataFrame,
    balance: DataFrame,
    cash_flows: DataFrame,
    test_from: date = TEST_FROM,
) -> DataFrame:
    """Build annual rows with point-in-time features (``inputs``) and the next-year loss label."""
    join_keys = ["ticker", "period_date"]
    annual_balance_df = filter_company_periods(balance).selectExpr(
        *join_keys, "total_debt", "total_assets"
    )
    return (
        filter_company_periods(income)
        .join(annual_balance_df, join_keys, "left")
        .join(
            filter_company_periods(cash_flows).selectExpr(*join_keys, "free_cash_flow"),
            join_keys,
            "left",
        )
        .selectExpr(
            "*",
            f"lead(net_income) OVER ({_BY_DATE}) < 0 AS next_loss",
            f"lead(period_date) OVER ({_BY_DATE}) AS next_date",
        )
        .filter("revenue > 0 AND net_income IS NOT NULL")
        .selectExpr(
            *join_keys,
            f"""CASE WHEN next_loss IS NULL THEN 'score'
                     WHEN next_date < {date_literal(test_from)} THEN 'train'
                     ELSE 'test' END AS split""",
            "next_loss",
            f"array({', '.join(FEATURES.values())}) AS inputs",
        )
    )


def fit(training_data: DataFrame) -> LogisticRegressionModel:
    # A half-weight pseudo-observation per class keeps the fit defined on empty or one-class data.
    prior_df = training_data.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label",
        "0.5D AS weight",
        f"array_repeat(0D, {len(FEATURES)}) AS inputs",
    )
    observed_df = training_data.selectExpr(
        "IF(next_loss, 1D, 0D) AS label", "1D AS weight", "inputs"
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=_PENALTY, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE
    )
    model = estimator.fit(_with_features(observed_df.unionByName(prior_df)))
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        raise RuntimeError(
            f"The loss model has not converged after {_MAX_ITERATIONS} steps."
        )
    return model


def load(model_path: str) -> LogisticRegressionModel:
    """Load a model saved by :func:`next_year_loss_model`."""
    return LogisticRegressionModel.load(model_path)


def score(model: LogisticRegressionModel, dataset: DataFrame) -> DataFrame:
    """Predict ``loss_probability`` for each row from :func:`company_years`."""
    return (
        model.transform(_with_features(dataset))
        .withColumn("chances", vector_to_array("probability"))
        .selectExpr(
            "ticker",
            "period_date",
            "split",
            "next_loss",
            "chances[1] AS loss_probability",
        )
    )


def evaluate(predictions: DataFrame) -> Quality:
    """Evaluate test predictions against a baseline that always predicts the training base rate."""
    labeled_df = predictions.selectExpr(
        "split", "loss_probability", "IF(next_loss, 1D, 0D) AS label"
    )
    test_filter = "FILTER (WHERE split = 'test')"
    test_rows, test_rate, train_rate, squared_error = labeled_df.agg(
        *aliased_columns(
            test_rows=f"count(*) {test_filter}",
            test_rate=f"avg(label) {test_filter}",
            train_rate="avg(label) FILTER (WHERE split = 'train')",
            squared_error=f"avg(pow(loss_probability - label, 2)) {test_filter}",
        )
    ).first()

    baseline_error = auc = None
    if test_rows and train_rate is not None:
        baseline_error = (
            test_rate * (1 - train_rate) ** 2 + (1 - test_rate) * train_rate**2
        )
    if test_rows and 0 < test_rate < 1:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="loss_probability")
        auc = evaluator.evaluate(labeled_df.filter("split = 'test'"))
    return Quality(test_rows, squared_error, baseline_error, auc)


def _with_features(rows: DataFrame) -> DataFrame:
    return rows.withColumn("features", array_to_vector("inputs"))
