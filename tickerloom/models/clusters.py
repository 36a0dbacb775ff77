"""Cluster companies by financial ratios, for comparison with their declared business models."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickerloom.functions.numbers import clamp, safe_divide
from tickerloom.operators.keyed import last_per_key
from tickerloom.operators.kmeans import with_clusters
from tickerloom.plans.reports import filter_company_periods
from tickerloom.session import materialize

FEATURES = {
    "gross_margin": safe_divide("gross_profit", "revenue"),
    "net_margin": safe_divide("net_income", "revenue"),
    "debt_ratio": safe_divide("total_debt", "total_assets"),
}


def build_latest_profiles(income: DataFrame, balance: DataFrame) -> DataFrame:
    """Return margins and debt ratio for each company's latest complete year, clamped to [-1, 1]."""
    valid_income_df = filter_company_periods(income).filter(
        "revenue > 0 AND gross_profit IS NOT NULL AND net_income IS NOT NULL"
    )
    valid_balance_df = filter_company_periods(balance).filter(
        "total_assets > 0 AND total_debt IS NOT NULL"
    )
    join_keys = ["ticker", "period_date"]
    feature_exprs = [f"{clamp(expr, 1)} AS {name}" for name, expr in FEATURES.items()]
    features_df = valid_income_df.join(valid_balance_df, join_keys).selectExpr(
        *join_keys, *feature_exprs
    )
    return last_per_key(features_df, ["ticker"], ["period_date"])


def peer_clusters(
    income: DataFrame, balance: DataFrame, num_clusters: int = 4
) -> DataFrame:
    """Cluster the latest company profiles with k-means on the unscaled features."""
    profiles_df = materialize(build_latest_profiles(income, balance), "profiles")
    return with_clusters(profiles_df, list(FEATURES), num_clusters)
