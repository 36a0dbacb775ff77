"""Analyses of each company's statements over time and across the statement tables.

Rows with a null ticker are excluded. The rest are unique per ticker, date and period type, so
the size of every window partition is bounded by the date range.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame

from tickerloom.functions.dates import month_number
from tickerloom.functions.numbers import (
    safe_divide,
    growth_percent,
    percent,
    ratio,
    as_wide_decimal,
)
from tickerloom.functions.sql import literals, aliased_columns
from tickerloom.operators.keyed import union_all
from tickerloom.plans.reports import GROSS_MARGIN, filter_company_periods
from tickerloom.schema import (
    BALANCE,
    CASH_FLOWS,
    INCOME,
    PERIOD_KEY,
    PERIOD_TYPES,
    STATEMENT_TABLES,
    LoadedTable,
)

DAYS_PER_YEAR = 365.25
# Minimum gap for two annual rows to count as a year apart, regardless of fiscal calendar.
MIN_SPAN_DAYS = 360

_DATE_WINDOW = "PARTITION BY ticker ORDER BY period_date"
_MONTH_WINDOW = "PARTITION BY ticker ORDER BY month_no"
_FISCAL_YEAR_WINDOW = f"{_MONTH_WINDOW} RANGE BETWEEN 11 PRECEDING AND CURRENT ROW"
_MONTH_NO = f"{month_number('period_date')} AS month_no"
_IS_REGULAR_PERIOD = f"ticker IS NOT NULL AND period_type IN ({literals(PERIOD_TYPES)})"


def quarterly_growth(income: DataFrame) -> DataFrame:
    """Compute quarter-over-quarter and year-over-year growth in quarterly revenue.

    The year-ago quarter is matched by month, so a missing quarter never shifts the comparison.
    """
    year_ago_window = f"{_MONTH_WINDOW} RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING"
    return (
        filter_company_periods(income, "quarterly")
        .selectExpr("ticker", "period_date", "revenue", _MONTH_NO)
        .selectExpr(
            "ticker",
            "period_date",
            "revenue",
            f"lag(revenue) OVER ({_DATE_WINDOW}) AS prev_revenue",
            f"max_by(revenue, period_date) OVER ({year_ago_window}) AS year_ago_revenue",
        )
        .selectExpr(
            "*",
            f"{growth_percent('revenue', 'prev_revenue')} AS qoq_growth_pct",
            f"{growth_percent('revenue', 'year_ago_revenue')} AS yoy_growth_pct",
        )
    )


def trailing_twelve_months(income: DataFrame, cash_flows: DataFrame) -> DataFrame:
    """Compute TTM revenue, net income, free cash flow and net margin at each quarter end.

    A sum is null unless the twelve calendar months contain exactly four values, so an older
    quarter is never substituted for a missing one.
    """
    measures = ("revenue", "net_income", "free_cash_flow")
    quarters = union_all(
        [
            filter_company_periods(income, "quarterly").selectExpr(
                "ticker",
                "period_date",
                _MONTH_NO,
                "revenue",
                "net_income",
                "true AS is_income",
            ),
            filter_company_periods(cash_flows, "quarterly").selectExpr(
                "ticker",
                "period_date",
                _MONTH_NO,
                "free_cash_flow",
                "false AS is_income",
            ),
        ]
    )

    def ttm_expr(agg_expr: str) -> str:
        # No single window frame can start at a month and end at a date, so subtract running totals.
        pre_ttm_window = (
            f"{_MONTH_WINDOW} RANGE BETWEEN UNBOUNDED PRECEDING AND 12 PRECEDING"
        )
        return f"{agg_expr} OVER ({_DATE_WINDOW}) - coalesce({agg_expr} OVER ({pre_ttm_window}), 0)"

    ttm_sums = [
        f"IF({ttm_expr(f'count({name})')} = 4, {as_wide_decimal(ttm_expr(f'sum({name})'))}, NULL) "
        f"AS ttm_{name}"
        for name in measures
    ]
    return (
        quarters.selectExpr("ticker", "period_date", "is_income", *ttm_sums)
        .filter("is_income")
        .drop("is_income")
        .selectExpr(
            "*", f"{percent('ttm_net_income', 'ttm_revenue')} AS ttm_net_margin_pct"
        )
    )


def quarterly_annual_reconciliation(
    income: DataFrame, cash_flows: DataFrame
) -> DataFrame:
    """Reconcile each annual flow measure against the sum of its fiscal year's quarters."""
    annual_flows = _flows_with_quarters(income, cash_flows, with_months=False)
    return annual_flows.selectExpr(
        "*",
        f"IF(quarter_count = 4, {as_wide_decimal('annual_amount - quarter_sum')}, NULL) AS difference",
    ).selectExpr(
        "*",
        """CASE WHEN difference IS NULL THEN 'incomplete'
                WHEN difference = 0 THEN 'match'
                ELSE 'mismatch' END AS status""",
    )


def implied_quarters(income: DataFrame, cash_flows: DataFrame) -> DataFrame:
    """Derive a missing quarterly flow as the annual amount minus the other three quarters.

    Many companies report no separate fourth quarter. The three reported quarters must fall in the
    fiscal year's quarter-end months. The implied one is dated at the end of the remaining month.
    """
    missing_months = (
        "array_except(sequence(month_no, month_no - 9, -3), quarter_months)"
    )
    return (
        _flows_with_quarters(income, cash_flows, with_months=True)
        .filter("quarter_count = 3 AND annual_amount IS NOT NULL")
        .selectExpr("*", _MONTH_NO)
        .filter(f"size({missing_months}) = 1")
        .selectExpr(
            "ticker",
            "period_date AS fiscal_year_end",
            "measure",
            f"last_day(add_months(period_date, {missing_months}[0] - month_no)) AS quarter_end",
            f"{as_wide_decimal('annual_amount - quarter_sum')} AS implied_amount",
        )
    )


def _flows_with_quarters(
    income: DataFrame, cash_flows: DataFrame, with_months: bool
) -> DataFrame:
    """Unpivot annual rows by measure, with the count and sum of the fiscal year's quarters."""

    def build_comparison_struct(measure: str) -> str:
        quarter_amount = f"IF(period_type = 'quarterly', {measure}, NULL)"
        fields = [
            f"'{measure}' AS measure",
            f"{measure} AS annual_amount",
            f"count({quarter_amount}) OVER ({_FISCAL_YEAR_WINDOW}) AS quarter_count",
            f"{as_wide_decimal(f'sum({quarter_amount}) OVER ({_FISCAL_YEAR_WINDOW})')} AS quarter_sum",
        ]
        if with_months:
            quarter_month = f"IF({quarter_amount} IS NULL, NULL, month_no)"
            fields.append(
                f"collect_list({quarter_month}) OVER ({_FISCAL_YEAR_WINDOW}) AS quarter_months"
            )
        return f"struct({', '.join(fields)})"

    def unpivot_flows(statements: DataFrame, table: LoadedTable) -> DataFrame:
        comparisons = ", ".join(map(build_comparison_struct, table.money_columns))
        return (
            statements.filter(_IS_REGULAR_PERIOD)
            .selectExpr("*", _MONTH_NO)
            .selectExpr(*PERIOD_KEY, f"array({comparisons}) AS comparisons")
            .filter("period_type = 'annual'")
            .selectExpr("ticker", "period_date", "inline_outer(comparisons)")
        )

    return unpivot_flows(income, INCOME).unionByName(
        unpivot_flows(cash_flows, CASH_FLOWS)
    )


def annual_statements(
    income: DataFrame, balance: DataFrame, cash_flows: DataFrame
) -> DataFrame:
    """Return all twelve measures and the number of available statements per ticker and year end.

    A union followed by an aggregation replaces two full outer joins and needs only one shuffle.
    """
    all_statements = union_all(
        filter_company_periods(df).selectExpr(
            "ticker", "period_date", *table.money_columns
        )
        for df, table in (
            (income, INCOME),
            (balance, BALANCE),
            (cash_flows, CASH_FLOWS),
        )
    )
    measure_aggs = {
        name: f"max({name})"
        for table in STATEMENT_TABLES
        for name in table.money_columns
    }
    return all_statements.groupBy("ticker", "period_date").agg(
        *aliased_columns(statement_count="int(count(*))", **measure_aggs)
    )


def company_fundamentals(
    income: DataFrame, balance: DataFrame, cash_flows: DataFrame, companies: DataFrame
) -> DataFrame:
    """Compute ratios across the three annual statements, with company name and business model."""
    return (
        annual_statements(income, balance, cash_flows)
        .join(companies, "ticker", "left")
        .selectExpr(
            "ticker",
            "period_date",
            "name",
            "business_model",
            "statement_count",
            f"{percent('net_income', 'total_assets')} AS return_on_assets_pct",
            f"{percent('net_income', 'total_equity')} AS return_on_equity_pct",
            f"{percent('operating_income', 'revenue')} AS operating_margin_pct",
            f"{ratio('total_debt - cash', 'ebitda')} AS net_debt_to_ebitda",
            f"{percent('free_cash_flow', 'revenue')} AS fcf_margin_pct",
        )
    )


def revenue_decline_diagnosis(
    income: DataFrame, tolerance: Decimal | int = 2
) -> DataFrame:
    """Classify each decline in annual revenue by its likely cause.

    If gross margin fell by at most ``tolerance`` percentage points, the cause is lower sales
    volume (``volume``). Otherwise prices fell or costs rose (``price_or_cost``).
    """
    declines = (
        filter_company_periods(income)
        .selectExpr(
            "*",
            f"lag(revenue) OVER ({_DATE_WINDOW}) AS prev_revenue",
            f"lag(gross_profit) OVER ({_DATE_WINDOW}) AS prev_profit",
        )
        .filter("revenue > 0 AND revenue < prev_revenue")
    )
    return (
        declines.selectExpr(
            "ticker",
            "period_date",
            f"{growth_percent('revenue', 'prev_revenue')} AS growth_pct",
            f"{GROSS_MARGIN} AS gross_margin_pct",
            f"{percent('prev_profit', 'prev_revenue')} AS prev_margin_pct",
        )
        .selectExpr(
            "*",
            f"{as_wide_decimal('gross_margin_pct - prev_margin_pct')} AS margin_change",
        )
        .selectExpr(
            "*",
            f"""CASE WHEN margin_change IS NULL THEN 'unknown'
                     WHEN margin_change >= -({tolerance}) THEN 'volume'
                     ELSE 'price_or_cost' END AS diagnosis""",
        )
    )


def multi_year_summary(income: DataFrame) -> DataFrame:
    """Summarize each company's compound revenue growth, gross margin range and loss year count."""
    span_days = "datediff(max(period_date), min(period_date))"
    revenue_ratio = safe_divide(
        "max_by(revenue, period_date)", "min_by(revenue, period_date)"
    )
    annual_growth_factor = f"pow({revenue_ratio}, {DAYS_PER_YEAR}D / {span_days})"
    return (
        filter_company_periods(income)
        .filter("revenue > 0")
        .selectExpr("*", f"{GROSS_MARGIN} AS margin")
        .groupBy("ticker")
        .agg(
            *aliased_columns(
                period_count="count(*)",
                first_date="min(period_date)",
                last_date="max(period_date)",
                growth_factor=f"IF({span_days} >= {MIN_SPAN_DAYS}, {annual_growth_factor}, NULL)",
                min_margin_pct="min(margin)",
                max_margin_pct="max(margin)",
                loss_periods="count_if(net_income < 0)",
            )
        )
    )


def cash_burn_streaks(
    cash_flows: DataFrame, balance: DataFrame, min_quarters: int = 2
) -> DataFrame:
    """Find streaks of consecutive quarters with negative free cash flow, and their cash runway."""
    continues_streak = (
        f"lag(free_cash_flow) OVER ({_DATE_WINDOW}) < 0 "
        f"AND lag(month_no) OVER ({_DATE_WINDOW}) = month_no - 3"
    )
    streaks = (
        filter_company_periods(cash_flows, "quarterly")
        .selectExpr("ticker", "period_date", "free_cash_flow", _MONTH_NO)
        .selectExpr("*", f"({continues_streak}) IS NOT TRUE AS starts_streak")
        .filter("free_cash_flow < 0")
        .selectExpr("*", f"count_if(starts_streak) OVER ({_DATE_WINDOW}) AS streak_no")
        .groupBy("ticker", "streak_no")
        .agg(
            *aliased_columns(
                start_date="min(period_date)",
                end_date="max(period_date)",
                quarter_count="count(*)",
                cash_burned=as_wide_decimal("-sum(free_cash_flow)"),
            )
        )
        .filter(f"quarter_count >= {min_quarters:d}")
    )
    cash_balances = filter_company_periods(balance, "quarterly").selectExpr(
        "ticker", "period_date AS end_date", "cash AS ending_cash"
    )
    return streaks.join(cash_balances, ["ticker", "end_date"], "left").selectExpr(
        "ticker",
        "start_date",
        "end_date",
        "quarter_count",
        "cash_burned",
        "ending_cash",
        f"{ratio('ending_cash * quarter_count', 'cash_burned')} AS runway_quarters",
    )


def operating_unit_economics(
    operating_metrics: DataFrame, income: DataFrame, balance: DataFrame
) -> DataFrame:
    """Compute capacity and customer growth, recurring revenue ratios and debt per megawatt."""
    period_window = "PARTITION BY ticker, period_type ORDER BY period_date"
    added_mw = as_wide_decimal(
        f"installed_mw - lag(installed_mw) OVER ({period_window})"
    )
    return (
        operating_metrics.filter(_IS_REGULAR_PERIOD)
        .join(income.selectExpr(*PERIOD_KEY, "revenue"), list(PERIOD_KEY), "left")
        .join(balance.selectExpr(*PERIOD_KEY, "total_debt"), list(PERIOD_KEY), "left")
        .selectExpr(
            "ticker",
            "period_type",
            "period_date",
            f"{added_mw} AS added_mw",
            f"bigint(customers) - lag(customers) OVER ({period_window}) AS added_customers",
            f"{percent('recurring_revenue', 'revenue')} AS recurring_share_pct",
            f"{ratio('recurring_revenue', 'customers')} AS recurring_per_customer",
            f"{ratio('total_debt', 'installed_mw')} AS debt_per_mw",
        )
    )
