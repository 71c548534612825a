"""Test that approximate aggregates and ML models meet their documented error or accuracy bounds."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import create_df
from tests.comparison import assert_matches_sql, assert_rows_equal, open_duckdb
from tickerloom import Store
from tickerloom.finance.losses import forecast_losses
from tickerloom.operators.learning import assign_clusters
from tickerloom.plans.audits.feeds import approx_feed_distincts
from tickerloom.plans.catalog import load_reference_sql
from tickerloom.plans.fundamentals.valuation import approx_pe_quantiles
from tickerloom.plans.research.models import next_quarter_loss_model, peer_clusters
from tickerloom.tables import FINANCIAL, REPORT_KEY


@pytest.fixture(params=["sf0.01", "sf0.1", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_root / request.param)


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    with open_duckdb(data_dir) as connection:
        exact_rows = (
            connection.sql(load_reference_sql("exact_feed_distincts"))
            .order("fetch_date")
            .fetchall()
        )
    approx_rows = sorted(approx_feed_distincts(spark, data_dir).collect())
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_pe_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    with open_duckdb(data_dir) as connection:
        groups = connection.sql(load_reference_sql("sector_month_pes")).fetchall()
    pes_by_group = {(sector, month): np.array(pes) for sector, month, pes in groups}
    rows = approx_pe_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.n for row in rows} == {
        key: len(pes) for key, pes in pes_by_group.items()
    }
    for row in rows:
        pes = pes_by_group[row[:2]]
        assert pes.min() <= row.pe_p10 <= row.pe_p50 <= row.pe_p90 <= pes.max()
        for quantile, estimate in zip((0.1, 0.5, 0.9), row[3:]):
            assert (pes < estimate).sum() <= (quantile + 0.01) * row.n + 1
            assert (pes > estimate).sum() <= (1.01 - quantile) * row.n + 1


def test_peer_clusters_have_low_within_cluster_variance(spark, data_dir):
    result_df = peer_clusters(spark, data_dir)
    assert_matches_sql(
        result_df.drop("cluster_no"), load_reference_sql("peer_traits"), data_dir
    )
    matrix = np.array([row[1:] for row in result_df.collect()])
    features = matrix[:, :4]
    labels = matrix[:, 4].astype(int)
    assert set(labels) <= {0, 1, 2, 3}
    if len(matrix) >= 20:
        points = (features - features.mean(axis=0)) / features.std(axis=0)
        assert set(labels) == {0, 1, 2, 3}
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(4)]
        )
        nearest_labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        assert (nearest_labels == labels).mean() >= 0.9
        assert ((points - centroids[labels]) ** 2).sum() <= 0.7 * (points**2).sum()


def test_kmeans_converges_near_best_random_restart_on_heavy_tailed_features(spark):
    rng = np.random.default_rng(0)
    features = rng.standard_t(3, size=(600, 4))
    points = (features - features.mean(axis=0)) / features.std(axis=0)

    def assign_labels(centroids):
        return ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)

    def compute_centroids(labels):
        return np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )

    def compute_converged_cost(centroids):
        while not np.array_equal(
            centroids, centroids := compute_centroids(assign_labels(centroids))
        ):
            pass
        return ((points - centroids[assign_labels(centroids)]) ** 2).sum()

    df = create_df(
        spark,
        "n int, a double, b double, c double, d double",
        zip(range(600), *features.T),
    )
    labels = np.array(
        [
            row.cluster
            for row in sorted(assign_clusters(df, "abcd", 4, "cluster").collect())
        ]
    )
    assert (assign_labels(compute_centroids(labels)) == labels).all()
    best_cost = min(
        compute_converged_cost(rng.choice(points, 4, replace=False)) for _ in range(100)
    )
    assert compute_converged_cost(compute_centroids(labels)) <= 1.05 * best_cost


@pytest.mark.parametrize("values", [[1.0], [1.0] * 5, [1.0, 1.0, 9.0]])
def test_fewer_distinct_points_than_clusters(spark, values):
    df = create_df(spark, "x double, constant double", [(x, 0.1) for x in values])
    clustered_rows = assign_clusters(df, ["x", "constant"], 4, "cluster").collect()
    assert len(clustered_rows) == len(values)
    assert len({row.cluster for row in clustered_rows}) == len(set(values))


def area_under_curve(scores, is_positive):
    positives = scores[is_positive][:, None]
    negatives = scores[~is_positive]
    return ((positives > negatives) + (positives == negatives) / 2).mean()


def test_loss_model_meets_baseline_auc_on_held_out_year(spark, data_dir):
    with open_duckdb(data_dir) as connection:
        examples = (
            connection.sql(load_reference_sql("held_out_loss_examples"))
            .order("ALL")
            .fetchall()
        )
    predictions = sorted(next_quarter_loss_model(spark, data_dir).collect())
    assert [row[:4] for row in predictions] == [row[:4] for row in examples]
    assert all(0 <= row.loss_probability <= 1 for row in predictions)
    is_loss = np.array([row.is_loss for row in predictions], dtype=bool)
    if min(is_loss.sum(), (~is_loss).sum()) >= 25:
        last_margin_auc = area_under_curve(
            -np.array([row[4] for row in examples]), is_loss
        )
        model_auc = area_under_curve(
            np.array([row.loss_probability for row in predictions]), is_loss
        )
        assert model_auc >= last_margin_auc - 0.01


def test_forecast_has_no_target_leakage(spark, sample_dir):
    financial_df = Store(spark, sample_dir).read(FINANCIAL)
    is_last_period = (F.col("period_year") == 2024) & (F.col("period_month") == 12)
    metric_cols = [name for name, dtype in financial_df.dtypes if dtype == "double"]
    perturbed_df = financial_df.withColumns(
        {
            name: F.when(is_last_period, -7 * F.col(name)).otherwise(F.col(name))
            for name in metric_cols
        }
    )
    before_df, after_df = (
        forecast_losses(df).select(*REPORT_KEY, F.round("loss_probability", 6))
        for df in (financial_df, perturbed_df)
    )
    assert_rows_equal(after_df, before_df.collect())


@pytest.mark.parametrize(("first_year", "probability"), [(2024, 0.5), (2023, 1 / 3)])
def test_forecast_with_empty_or_single_class_training_set(
    spark, first_year, probability
):
    rows = [
        {
            **dict(zip(REPORT_KEY, (1, year, month))),
            "net_income_q": 1.0,
            "revenue_q": 9.0,
        }
        for year in range(first_year, 2025)
        for month in (3, 6)
    ]
    assert_rows_equal(
        forecast_losses(create_df(spark, FINANCIAL, rows)),
        [(1, 2024, 6, False, probability)],
    )
