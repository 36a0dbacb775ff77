"""Detect anomalies in incoming figures before a first-write-wins load persists a vendor error.

Each figure is compared with a baseline level computed from the company's full stored history of
that measure, on a signed log (asinh) scale that also handles zero and negative amounts. Its
deviation from the baseline gets two robust z-scores:

* ``company_score``: relative to the company's own period-over-period changes;
* ``peer_score``: relative to the deviations of companies with the same business model, for the
  same measure and period type.

``anomaly_score`` is the lower of the two, so neither a volatile company nor a shock to its whole
peer group triggers an alert. To stop a company from masking its own anomaly, each contributes one
observation, group statistics are shrunk towards the sector's, and groups of one or two companies
get zero weight. For a company without history, the magnitude of a non-zero amount is compared with
those of its peers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tickerloom.functions.numbers import quantile
from tickerloom.functions.sql import literals, aliased_columns
from tickerloom.operators.keyed import first_per_key, salted_join
from tickerloom.plans import feeds
from tickerloom.plans.feeds import FIGURE_KEY, RESPONSE_ORDER
from tickerloom.plans.revisions import union_stored_statements
from tickerloom.schema import PERIOD_KEY, PERIOD_TYPES, LoadedTable
from tickerloom.session import materialize

_SERIES_KEY = ("ticker", "period_type", "measure")
_SECTOR_KEY = ("period_type", "measure", "by_size")
_PEER_GROUP_KEY = (*_SECTOR_KEY, "model")
_IS_REGULAR_PERIOD = f"period_type IN ({literals(PERIOD_TYPES)})"

# The distance from the median of a normal distribution to a quartile, in standard deviations.
_QUARTILE_Z_SCORE = 0.6745
# Changes of about 10% are normal, however stable a series has been.
_MIN_SPREAD = 0.1
# Size differences of nearly 3x between peers are also normal.
_MIN_SIZE_SPREAD = 1.0
# The scale changes from logarithmic to linear below this fraction of the series' median magnitude.
_LINEAR_THRESHOLD = 0.1
# Maximum baseline shift per stored figure, in spreads, so that a bad value cannot skew it.
_MAX_STEP = 3


def statement_anomaly_scores(
    statement_feed: DataFrame,
    stored_tables: Mapping[LoadedTable, DataFrame],
    companies: DataFrame,
    *,
    alert_score: float = 6.0,
) -> DataFrame:
    """Return one scored row per distinct feed amount for tracked companies' unstored periods.

    ``run_date`` and ``fetch_id`` identify the first response with that amount.
    """
    history_df = union_stored_statements(stored_tables).filter(_IS_REGULAR_PERIOD)
    incoming_df = feeds.extract_money_figures(
        feeds.select_measure_lines(statement_feed).filter(_IS_REGULAR_PERIOD)
    )
    figures_df = materialize(
        first_per_key(incoming_df, (*FIGURE_KEY, "amount"), RESPONSE_ORDER)
        .join(history_df, ["kind", *PERIOD_KEY], "left_anti")
        .join(
            companies.selectExpr("ticker", "struct(business_model) AS model"), "ticker"
        )
        .join(_compute_baselines(history_df), list(_SERIES_KEY), "left")
        .selectExpr(
            *FIGURE_KEY,
            *RESPONSE_ORDER,
            "amount",
            "unit * sinh(level) AS typical_amount",
            "coalesce(history_count, 0) AS history_count",
            f"{_signed_log('amount / unit')} - level AS departure",
            "abs(departure) / own_spread AS company_score",
            "departure IS NULL AS by_size",
            "ln(abs(amount)) AS size",
            "model",
        ),
        "new-figures",
    )
    peer_score = "coalesce(abs(IF(by_size, size, departure) - centre) / spread, 0D)"
    return (
        salted_join(
            figures_df,
            _compute_peer_statistics(figures_df),
            _PEER_GROUP_KEY,
            "ticker, period_date, amount",
        )
        .selectExpr(
            *FIGURE_KEY,
            *RESPONSE_ORDER,
            "amount",
            "typical_amount",
            "history_count",
            "company_score",
            f"{peer_score} AS peer_score",
        )
        .selectExpr("*", "least(company_score, peer_score) AS anomaly_score")
        .selectExpr("*", f"anomaly_score >= {alert_score} AS is_suspect")
    )


def _compute_baselines(history: DataFrame) -> DataFrame:
    """Compute each series' scale ``unit``, the spread of its changes and its baseline ``level``.

    A series has one figure per period, so the collected arrays are bounded in size.
    """
    abs_changes = (
        "zip_with(scaled, slice(scaled, 2, size(scaled)), (a, b) -> abs(b - a))"
    )
    step_limit = f"{_MAX_STEP} * own_spread"
    update_level = f"(level, figure) -> level + greatest(-{step_limit}, least(figure - level, {step_limit}))"
    return (
        history.selectExpr("kind", *PERIOD_KEY, "explode(amounts) AS (measure, past)")
        .filter("past IS NOT NULL")
        .groupBy(*_SERIES_KEY)
        .agg(
            *aliased_columns(
                past="sort_array(collect_list(struct(period_date, double(past) AS x))).x"
            )
        )
        .selectExpr("*", "sort_array(transform(past, amount -> abs(amount))) AS sizes")
        .selectExpr(
            "*",
            f"greatest({quantile('sizes', 0.5)} * {_LINEAR_THRESHOLD}D, 1D) AS unit",
        )
        .selectExpr("*", f"transform(past, x -> {_signed_log('x / unit')}) AS scaled")
        .selectExpr("*", f"sort_array(array_compact({abs_changes})) AS changes")
        .selectExpr("*", "sort_array(scaled) AS ascending")
        .selectExpr(
            *_SERIES_KEY,
            "size(past) AS history_count",
            "unit",
            f"greatest({quantile('changes', 0.5)} / {_QUARTILE_Z_SCORE}D, {_MIN_SPREAD}D) AS own_spread",
            "scaled",
            f"{quantile('ascending', 0.5)} AS middle",
        )
        .selectExpr(
            "* EXCEPT (scaled, middle)",
            f"aggregate(scaled, middle, {update_level}) AS level",
        )
    )


def _compute_peer_statistics(figures: DataFrame) -> DataFrame:
    """Compute ``centre`` and ``spread`` per peer group, for deviations and sizes (``by_size``)."""
    unpivot_expr = "stack(2, false, departure, true, size) AS (by_size, value)"
    company_medians_df = (
        figures.selectExpr(*_SERIES_KEY, "model", unpivot_expr)
        .groupBy("ticker", *_PEER_GROUP_KEY)
        .agg(*aliased_columns(vote="percentile_approx(value, 0.5)"))
    )
    min_spread = f"IF(by_size, {_MIN_SIZE_SPREAD}D, {_MIN_SPREAD}D)"
    # A sector with too few companies defaults to zero expected deviation and a null expected size.
    sector_stats_df = _compute_robust_statistics(
        company_medians_df, _SECTOR_KEY
    ).selectExpr(
        *_SECTOR_KEY,
        "IF(weight > 0, centre, IF(by_size, NULL, 0D)) AS sector_centre",
        "IF(weight > 0, spread, 0D) AS sector_spread",
    )
    # Sector statistics are safe to broadcast: one row per measure, period type and comparison type.
    return (
        _compute_robust_statistics(company_medians_df, _PEER_GROUP_KEY)
        .join(broadcast(sector_stats_df), list(_SECTOR_KEY))
        .selectExpr(
            *_PEER_GROUP_KEY,
            "weight * centre + (1 - weight) * sector_centre AS centre",
            f"greatest(weight * spread + (1 - weight) * sector_spread, {min_spread}) AS spread",
        )
    )


def _compute_robust_statistics(
    company_medians: DataFrame, group_key: Sequence[str]
) -> DataFrame:
    """Compute the shrinkage weight, median and spread of each group.

    The spread uses the quartile nearer the median, so it is robust to a single outlier among three
    or more observations.
    """
    quartiles = "percentile_approx(vote, array(0.25, 0.5, 0.75))"
    return (
        company_medians.groupBy(*group_key)
        .agg(*aliased_columns(voters="count(vote)", q=quartiles))
        .selectExpr(
            *group_key,
            "IF(voters > 2, (voters - 2) / (voters - 1), 0D) AS weight",
            "q[1] AS centre",
            f"least(q[1] - q[0], q[2] - q[1]) / {_QUARTILE_Z_SCORE}D AS spread",
        )
    )


def _signed_log(value: str) -> str:
    # Spark's asinh loses all precision on large negative numbers.
    return f"sign({value}) * asinh(abs({value}))"
