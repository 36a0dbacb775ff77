"""Compare companies with peers that share their business model.

There are only a few business models, so peer groups are skewed: one can contain half of all
companies. Ranks and medians are exact, but no window partition or array holds an entire group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickerloom.functions.numbers import percent, as_wide_decimal
from tickerloom.functions.sql import aliased_columns
from tickerloom.operators.keyed import (
    join_aggregate,
    last_per_key,
    salted_join,
    union_all,
)
from tickerloom.operators.ordered import compute_value_ranks
from tickerloom.plans.reports import (
    DEBT_TO_EQUITY,
    GROSS_MARGIN,
    NET_MARGIN,
    filter_company_periods,
)
from tickerloom.session import materialize

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUARTILE_ACCURACY = 1000


def business_model_margins(income: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute pooled and median gross margin by business model and year, by model, and overall."""
    # Struct equality treats null fields as equal, so the struct is a null-safe join key.
    grains = """array(
        struct('model_year' AS grain, business_model, year(period_date) AS fiscal_year),
        struct('model' AS grain, business_model, int(NULL) AS fiscal_year),
        struct('total' AS grain, string(NULL) AS business_model, int(NULL) AS fiscal_year))"""
    cohort_margins = materialize(
        filter_company_periods(income)
        .filter("revenue > 0 AND gross_profit IS NOT NULL")
        .join(companies, "ticker")
        .selectExpr("*", f"{GROSS_MARGIN} AS margin")
        .selectExpr(
            "ticker",
            "revenue",
            "gross_profit",
            "margin",
            f"explode({grains}) AS cohort",
        ),
        "cohort-margins",
    )
    totals = cohort_margins.groupBy("cohort").agg(
        *aliased_columns(
            middle="(count(*) + 1) div 2",
            company_count="count(DISTINCT ticker)",
            total_revenue=f"sum({as_wide_decimal('revenue')})",
            total_profit=f"sum({as_wide_decimal('gross_profit')})",
        )
    )
    return (
        join_aggregate(
            compute_value_ranks(cohort_margins, ["cohort"], "margin"),
            totals,
            ["cohort"],
        )
        .filter("below < middle AND middle <= below + ties")
        .selectExpr(
            "cohort.*",
            "company_count",
            "total_revenue",
            f"{percent('total_profit', 'total_revenue')} AS gross_margin_pct",
            "margin AS median_margin_pct",
        )
    )


def peer_ranking(income: DataFrame, companies: DataFrame) -> DataFrame:
    """Rank each company by revenue and by net margin within its peer group and fiscal year."""
    annual_income = (
        filter_company_periods(income)
        .filter("revenue > 0 AND net_income IS NOT NULL")
        .selectExpr(
            "ticker",
            "year(period_date) AS fiscal_year",
            "period_date",
            "revenue",
            "net_income",
        )
    )
    members = materialize(
        last_per_key(annual_income, ["ticker", "fiscal_year"], ["period_date"])
        .join(companies, "ticker")
        .selectExpr(
            "ticker",
            "struct(fiscal_year, business_model) AS peers",
            "revenue",
            f"{NET_MARGIN} AS net_margin_pct",
        ),
        "peer-members",
    )

    def add_cumulative_count(
        df: DataFrame, value_column: str, output_column: str
    ) -> DataFrame:
        ranks = compute_value_ranks(members, ["peers"], value_column)
        counts = ranks.selectExpr(
            "peers", value_column, f"below + ties AS {output_column}"
        )
        return salted_join(df, counts, ["peers", value_column], "ticker")

    totals = members.groupBy("peers").agg(
        *aliased_columns(
            peer_count="count(*)", peer_revenue=f"sum({as_wide_decimal('revenue')})"
        )
    )
    ranked = add_cumulative_count(members, "revenue", "no_more_revenue")
    ranked = materialize(
        add_cumulative_count(ranked, "net_margin_pct", "no_more_margin"), "peer-ranks"
    )
    return salted_join(ranked, totals, ["peers"], "ticker").selectExpr(
        "ticker",
        "peers.*",
        "revenue",
        "net_margin_pct",
        f"{percent('revenue', 'peer_revenue')} AS revenue_share_pct",
        "1 + peer_count - no_more_revenue AS revenue_rank",
        "1 + peer_count - no_more_margin AS margin_rank",
        "peer_count",
    )


def approx_ratio_bands(
    income: DataFrame, balance: DataFrame, companies: DataFrame
) -> DataFrame:
    """Estimate quartiles of gross margin, net margin and leverage per business model and year."""
    unpivot_expr = (
        f"stack(2, 'gross_margin_pct', {GROSS_MARGIN}, 'net_margin_pct', {NET_MARGIN})"
    )
    ratios = union_all(
        [
            filter_company_periods(income).selectExpr(
                "ticker", "period_date", f"{unpivot_expr} AS (metric, value)"
            ),
            filter_company_periods(balance).selectExpr(
                "ticker",
                "period_date",
                "'debt_to_equity' AS metric",
                f"{DEBT_TO_EQUITY} AS value",
            ),
        ]
    )
    bands = (
        ratios.filter("value IS NOT NULL")
        .join(companies, "ticker")
        .groupBy(
            "business_model",
            *aliased_columns(fiscal_year="year(period_date)"),
            "metric",
        )
        .agg(
            *aliased_columns(
                value_count="count(*)",
                lowest="min(value)",
                highest="max(value)",
                quartiles=f"percentile_approx(value, array(0.25, 0.5, 0.75), {_QUARTILE_ACCURACY})",
            )
        )
    )
    # Clamp to the observed range: the sketch stores doubles, so huge ratios can round outside it.
    quartiles = [
        f"least(greatest(quartiles[{index}], lowest), highest) AS {name}"
        for index, name in enumerate(("p25", "p50", "p75"))
    ]
    return bands.selectExpr(
        "business_model", "fiscal_year", "metric", "value_count", *quartiles
    )
