"""Tests for the models, using brute-force reference implementations or held-out data."""

import itertools
import statistics
from datetime import date, timedelta

import numpy as np
import pytest

from tests.builders import (
    company,
    create_dataframe,
    statement_feed_row,
    period_row,
    price_row,
    sorted_values,
    values,
)
from tests.comparison import assert_matches_sql, assert_same_rows, query_duckdb
from tickerloom.models import anomalies, loss, outliers, revenue
from tickerloom.queries import duckdb_terms as duck
from tickerloom.queries import models
from tickerloom.schema import (
    BALANCE,
    CASH_FLOWS,
    COMPANIES,
    INCOME,
    PRICES,
    STATEMENT_FEED,
    STATEMENT_TABLES,
)
from tickerloom.sources.tables import read_table, read_tables


@pytest.fixture(params=["sample_dir", "large_sample_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["sample_dir", "large_sample_dir"])
def realistic_dir(request):
    return request.getfixturevalue(request.param)


def build_returns_matrix(data_dir):
    rows = query_duckdb(
        f"""WITH {duck.RETURNS_CTE}
        SELECT ticker, list(dayofyear(date) - 1), list(daily_return) FROM returns
        WHERE year(date) = 2025 GROUP BY ticker
        HAVING count(*) >= 60 AND bool_or(daily_return <> 0) ORDER BY ticker""",
        data_dir,
    )
    matrix = np.zeros((len(rows), 366))
    for row, (_, days, returns) in zip(matrix, rows):
        row[days] = np.clip(returns, -0.2, 0.2)
    return [(ticker, len(days)) for ticker, days, _ in rows], matrix


def test_comoving_pairs_match_brute_force_search(spark, data_dir):
    tickers, matrix = build_returns_matrix(data_dir)
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = np.triu(unit_vectors @ unit_vectors.T, 1)
    expected = {
        (tickers[a][0], tickers[b][0]): cosines[a, b]
        for a, b in np.argwhere(cosines >= 0.6)
    }

    actual = models.comoving_pairs(spark, data_dir).collect()

    assert len({row[:2] for row in actual}) == len(actual) >= 0.95 * len(expected)
    assert [row.similarity for row in actual] == pytest.approx(
        [expected[row[:2]] for row in actual]
    )


def test_common_factor_matches_numpy_svd(spark, data_dir):
    tickers, matrix = build_returns_matrix(data_dir)
    left_vectors, singular_values, _ = np.linalg.svd(matrix, full_matrices=False)
    loadings = left_vectors[:, 0] * np.sign(left_vectors[:, 0].sum())
    explained_ratio = float(singular_values[0] ** 2 / (matrix**2).sum())
    expected = [
        (*ticker, float(loading), explained_ratio)
        for ticker, loading in zip(tickers, loadings)
    ]
    assert_same_rows(values(models.common_return_factor(spark, data_dir)), expected)


def test_sigma_clipping_matches_reference_implementation(spark, data_dir):
    sql = f"WITH {duck.RETURNS_CTE} SELECT ticker, list((date, daily_return)) FROM returns GROUP BY ALL"
    expected = []
    for ticker, history in query_duckdb(sql, data_dir):
        remaining = dict(history)
        for iteration in itertools.count(1):
            if len(set(remaining.values())) < 2:
                break
            mean, stddev = np.mean(list(remaining.values())), np.std(
                list(remaining.values()), ddof=1
            )
            outlier_days = [
                day
                for day, value in remaining.items()
                if abs(value - mean) > 4 * stddev
            ]
            if not outlier_days:
                break
            expected += [
                (ticker, str(day), remaining.pop(day), iteration)
                for day in outlier_days
            ]
    assert_same_rows(values(models.return_outlier_clipping(spark, data_dir)), expected)


def test_extreme_outlier_masks_smaller_outlier_for_one_iteration(spark):
    closes = [10] * 30 + [11] * 30 + [1100] * 30
    rows = [
        price_row("AAA", date(2024, 1, 1) + timedelta(n), x)
        for n, x in enumerate(closes)
    ]
    rows += [price_row("TWO", "2024-01-01", 1), price_row("TWO", "2024-01-02", 50)]
    outliers_df = outliers.return_outlier_clipping(
        create_dataframe(spark, PRICES, rows)
    )
    assert sorted_values(outliers_df, "date", "round_no") == [
        ("2024-01-31", 2),
        ("2024-03-01", 1),
    ]


def squared_distances(points, centroids):
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def cluster_means(points, labels):
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def test_clusters_converge_with_cost_close_to_multi_start_kmeans(spark, realistic_dir):
    rows = models.peer_clusters(spark, realistic_dir).collect()
    points = np.array([row[2:5] for row in rows])
    labels = np.array([row[5] for row in rows])
    distances = squared_distances(points, cluster_means(points, labels))

    costs, rng = [], np.random.default_rng(0)
    for _ in range(30):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(60):
            centroids = cluster_means(
                points, squared_distances(points, centroids).argmin(axis=1)
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())

    assert set(labels) == {0, 1, 2, 3}
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert distances[np.arange(len(rows)), labels].sum() <= 1.05 * min(costs)


def test_clusters_use_latest_complete_year_per_company(spark, messy_dir):
    sql = f"""
        SELECT ticker, period_date,
            least(greatest(gross_profit / revenue, -1), 1) AS gross_margin,
            least(greatest(net_income / revenue, -1), 1) AS net_margin,
            least(greatest(total_debt / total_assets, -1), 1) AS debt_ratio
        FROM income_statements JOIN balance_sheets USING (ticker, period_date, period_type)
        WHERE {duck.IS_ANNUAL} AND revenue > 0 AND total_assets > 0
            AND gross_profit + net_income + total_debt IS NOT NULL
        QUALIFY period_date = max(period_date) OVER (PARTITION BY ticker)"""
    assert_matches_sql(
        models.peer_clusters(spark, messy_dir).drop("cluster_id"), sql, messy_dir
    )


def test_backtest_holds_out_latest_quarter_per_company(spark, data_dir):
    backtest_df = models.quarterly_revenue_forecast(spark, data_dir)
    sql = f"""
        SELECT ticker, max(period_date) AS period_date, count(*) - 1 AS history_count,
            list(revenue ORDER BY period_date)[-1] AS actual_revenue,
            list(revenue ORDER BY period_date)[-2] AS naive_revenue
        FROM income_statements WHERE {duck.IS_QUARTERLY} AND revenue > 0
        GROUP BY ticker HAVING count(*) >= 13"""
    assert_matches_sql(backtest_df.drop("forecast_revenue"), sql, data_dir)
    assert all(
        0 < forecast < np.inf for (forecast,) in values(backtest_df, "forecast_revenue")
    )


def test_forecast_beats_naive_baseline(spark, realistic_dir):
    backtest_df = revenue.quarterly_revenue_backtest(
        read_table(spark, realistic_dir, INCOME)
    )
    errors = revenue.compute_backtest_errors(backtest_df).first()
    abs_log_errors = [
        abs(np.log(r.forecast_revenue / float(r.actual_revenue)))
        for r in backtest_df.collect()
    ]
    assert errors.model_error == pytest.approx(statistics.median_low(abs_log_errors))
    assert errors.model_error < 0.8 * errors.naive_error


def test_forecast_learns_seasonality_without_holdout_leakage(spark):
    rows = [
        period_row(
            ticker,
            date(2021 + n // 4, 3 + 3 * (n % 4), 30),
            "quarterly",
            revenue=amount,
        )
        for ticker, held_out in (("AAA", 1), ("BBB", 10**9))
        for n, amount in enumerate([100, 150, 120, 60] * 3 + [100, held_out])
    ]
    backtest_df = revenue.quarterly_revenue_backtest(
        create_dataframe(spark, INCOME, rows)
    )
    assert [row.forecast_revenue for row in backtest_df.collect()] == pytest.approx(
        [150, 150]
    )


def area_under_roc(scores, labels):
    differences = scores[labels][:, None] - scores[~labels][None]
    return (np.sign(differences).mean() + 1) / 2


def test_loss_model_beats_baselines_and_can_be_reloaded(spark, realistic_dir, tmp_path):
    statements = read_tables(spark, realistic_dir, *STATEMENT_TABLES)
    scored_df, metrics = loss.next_year_loss_model(*statements, str(tmp_path / "model"))
    test_df = scored_df.filter("split = 'test'").join(
        statements[0].filter("period_type = 'annual'"), ["ticker", "period_date"]
    )
    eval_df = test_df.selectExpr(
        "next_loss", "loss_probability", "double(-net_income / revenue)"
    )
    labels, probabilities, baseline_scores = map(np.array, zip(*eval_df.collect()))

    assert metrics.squared_error == pytest.approx(
        ((probabilities - labels) ** 2).mean()
    )
    assert metrics.squared_error < metrics.base_rate_squared_error
    assert metrics.area_under_roc == pytest.approx(
        area_under_roc(probabilities, labels), abs=0.002
    )
    assert metrics.area_under_roc >= area_under_roc(baseline_scores, labels) - 0.02

    saved_metrics = spark.read.parquet(str(tmp_path / "model" / loss.QUALITY)).first()
    assert loss.Quality(*saved_metrics) == metrics
    rescored_df = loss.score(
        loss.load(str(tmp_path / "model")), loss.company_years(*statements)
    )
    assert_same_rows(values(rescored_df), values(scored_df))


def test_models_are_saved_with_metrics_to_model_path(spark, sample_dir, tmp_path):
    for query in (models.quarterly_revenue_forecast, models.next_year_loss_model):
        query(spark, sample_dir, model_path=str(tmp_path / query.__name__))
        (metrics,) = spark.read.parquet(
            str(tmp_path / query.__name__ / "quality")
        ).collect()
        assert None not in metrics


def test_fit_raises_when_not_converged(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(loss, "_MAX_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="converged"):
        models.next_year_loss_model(spark, sample_dir)


def test_loss_model_scores_years_with_missing_features(spark, messy_dir):
    scored_df = models.next_year_loss_model(spark, messy_dir)
    sql = f"""
        SELECT ticker, period_date,
            CASE WHEN lead(net_income) OVER years IS NULL THEN 'score'
                WHEN year(lead(period_date) OVER years) < 2023 THEN 'train'
                ELSE 'test' END AS split,
            lead(net_income) OVER years < 0 AS next_loss
        FROM income_statements WHERE {duck.IS_ANNUAL}
        WINDOW years AS (PARTITION BY ticker ORDER BY period_date)
        QUALIFY revenue > 0 AND net_income IS NOT NULL"""
    assert_matches_sql(scored_df.drop("loss_probability"), sql, messy_dir)
    assert all(
        0 <= probability <= 1
        for (probability,) in values(scored_df, "loss_probability")
    )


def test_features_have_no_lookahead_bias(spark):
    def build_2020_features(next_year_income):
        rows = [
            period_row("AAA", "2020-12-31", revenue=100, net_income=5),
            period_row("AAA", "2021-12-31", revenue=100, net_income=next_year_income),
        ]
        empty_dfs = create_dataframe(spark, BALANCE, []), create_dataframe(
            spark, CASH_FLOWS, []
        )
        features_df = loss.company_years(
            create_dataframe(spark, INCOME, rows), *empty_dfs
        )
        return values(features_df.filter("year(period_date) = 2020"), "inputs")

    assert build_2020_features(-90) == build_2020_features(90)


def test_anomaly_scores_flag_errors_but_not_sector_wide_shocks(spark):
    new_revenue = {f"OK{n}": 1030.0 + 10 * n for n in range(6)}
    new_revenue |= {"UNITS": 1_050_000.0, "SIGN": -1050.0, "ERRATIC": 9000.0}
    new_revenue |= {f"SHOCK{n}": 200.0 + n for n in range(4)}
    history = [
        period_row(
            ticker, f"{year}-12-31", revenue=erratic if ticker == "ERRATIC" else steady
        )
        for ticker in new_revenue
        for year, steady, erratic in (
            (2022, 980, 100),
            (2023, 1000, 8000),
            (2024, 1020, 900),
        )
    ]
    new_revenue |= {"DEBUT": 1100.0, "DEBIT": -900.0, "GIANT": 1e15}
    lines = [
        statement_feed_row(ticker, "Total Revenue", {"2025-12-31": amount})
        for ticker, amount in new_revenue.items()
    ]
    lines += [
        statement_feed_row(
            "OK0", "Total Revenue", {"2024-12-31": 1.0, "2026-12-31": None}
        ),
        lines[0],
    ]
    companies = [
        company(ticker, None if "SHOCK" in ticker else "TPO") for ticker in new_revenue
    ]

    scores_df = anomalies.statement_anomaly_scores(
        create_dataframe(spark, STATEMENT_FEED, lines),
        {INCOME: create_dataframe(spark, INCOME, history)},
        create_dataframe(spark, COMPANIES, companies),
    )

    assert sorted_values(scores_df, "ticker", "is_suspect") == [
        (ticker, ticker in ("UNITS", "SIGN", "GIANT")) for ticker in sorted(new_revenue)
    ]


@pytest.mark.parametrize("bystanders", [0, 20])
def test_unit_errors_are_flagged_in_small_peer_groups(spark, bystanders):
    peer_groups = {"ALONE": "Solo"} | (
        {"ONE": "Pair", "TWO": "Pair"} if bystanders else {}
    )
    peer_groups |= {f"SHOCK{n}": "Large" for n in range(bystanders)}
    history = [
        period_row(ticker, f"{2005 + n}-12-31", revenue=round(1000 * 1.2 ** (n - 19)))
        for ticker in peer_groups
        for n in range(20)
    ]
    lines = [
        statement_feed_row(
            ticker, "Total Revenue", {"2025-12-31": 10.0 if "SHOCK" in ticker else 1e6}
        )
        for ticker in peer_groups
    ]
    scores_df = anomalies.statement_anomaly_scores(
        create_dataframe(spark, STATEMENT_FEED, lines),
        {INCOME: create_dataframe(spark, INCOME, history)},
        create_dataframe(
            spark, COMPANIES, itertools.starmap(company, peer_groups.items())
        ),
    )
    assert sorted_values(
        scores_df, "ticker", "history_count", "typical_amount", "is_suspect"
    ) == [
        (ticker, 20, pytest.approx(1000), "SHOCK" not in ticker)
        for ticker in sorted(peer_groups)
    ]


def test_every_new_figure_has_finite_anomaly_score(spark, messy_dir):
    scores_df = models.statement_anomaly_scores(spark, messy_dir)
    sql = f"""
        WITH {duck.FIGURES_CTE}, {duck.STORED_CTE}
        SELECT DISTINCT ticker, period_type, period_date, measure, money AS amount
        FROM (SELECT *, period_date AS row_date FROM figures)
        ANTI JOIN stored USING (table_name, ticker, period_type, row_date)
        WHERE measure IS NOT NULL AND money IS NOT NULL AND {duck.IS_TRACKED}
            AND period_type IN ('annual', 'quarterly')"""
    figures_df = scores_df.select(
        "ticker", "period_type", "period_date", "measure", "amount"
    )
    assert_matches_sql(figures_df, sql, messy_dir)
    assert all(0 <= score < np.inf for (score,) in values(scores_df, "anomaly_score"))
