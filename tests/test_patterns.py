"""Test linear regression, clustering and silhouette scores against brute-force references."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tests.support import column, series, run_reference_query
from yardwatt.models import clustering, linear, silhouette
from yardwatt.queries import features, patterns
from yardwatt.schema import HOUR_KEY

CONDITIONS = list(patterns.CONDITION_FEATURES)
REGIME = list(patterns.REGIME_FEATURES)


def build_design_matrix(pdf, feature_cols):
    return np.column_stack([np.ones(len(pdf)), pdf[feature_cols].to_numpy(float)])


def fit_least_squares(pdf, feature_cols):
    """Return the intercept and coefficients, or all NaN if the design matrix is rank deficient."""
    solution, _, rank, _ = np.linalg.lstsq(
        build_design_matrix(pdf, feature_cols), pdf.power_w.to_numpy()
    )
    return solution if rank == len(solution) else np.full(len(solution), np.nan)


def silhouette_scores(points, labels):
    scores, clusters = [], set(labels)
    for point, label in zip(points, labels):
        distances = np.linalg.norm(points - point, axis=1)
        same_cluster = labels == label
        intra_dist = distances[same_cluster].sum() / max(same_cluster.sum() - 1, 1)
        inter_dist = min(
            distances[labels == other].mean() for other in clusters - {label}
        )
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if same_cluster.sum() > 1
            else 0.0
        )
    return np.array(scores)


def spread(points):
    return ((points - points.mean(axis=0)) ** 2).sum() if len(points) else 0.0


def assert_valid_clusters(points, labels, reported_centroids):
    """Check centroids are sorted means, points use the nearest, and inertia <= 1.25x a tertile split's."""
    num_clusters = min(3, len(np.unique(points, axis=0)))
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(num_clusters)]
    )
    assert reported_centroids == approx(centroids[labels])
    assert centroids.tolist() == sorted(centroids.tolist())
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.99
    baseline_inertia = min(
        sum(map(spread, np.array_split(points[axis.argsort()], 3))) for axis in points.T
    )
    assert ((points - centroids[labels]) ** 2).sum() <= 1.25 * baseline_inertia + 1e-9


def test_linear_models_match_numpy(result_of, data_dir):
    models = (
        result_of(patterns.linear_load_model, data_dir)
        .to_pandas()
        .set_index("terminal_id")
    )
    by_terminal = run_reference_query("compact_features", data_dir).groupby(
        "terminal_id"
    )
    assert set(models.index) == set(by_terminal.groups)
    for terminal_id, pdf in by_terminal:
        feature_cols = [*CONDITIONS, "power_w_lag_168"]
        solution = fit_least_squares(pdf, feature_cols)
        residuals = (
            pdf.power_w.to_numpy() - build_design_matrix(pdf, feature_cols) @ solution
        )
        r2 = 100 * (1 - np.mean(residuals**2) / pdf.power_w.var(ddof=0))
        mape = 100 * np.mean(
            abs(residuals) / np.maximum(abs(pdf.power_w.to_numpy()), 2**-52)
        )
        expected = [len(pdf), *solution, r2, mape, 100 - mape]
        assert list(models.loc[terminal_id]) == approx(
            expected, rel=1e-9, abs=1e-9, nan_ok=True
        )


@pytest.mark.parametrize(
    "x, z",
    [([1, 2], [5, 3]), ([1, 2, 3, 5], [0.1] * 4), ([1, 2, 3, 5], [0.3, 0.6, 0.9, 1.5])],
    ids=["too few rows", "constant", "collinear"],
)
def test_rank_deficient_fit_returns_null_coefficients(spark, x, z):
    df = series(spark, x=x, z=z, power_w=[value**2 for value in x])
    assert tuple(linear.fit_linear(df, ["x", "z"]).first()) == (1, None, None, None)


def test_linear_holdout_fits_on_train_rows_only(result_of, data_dir):
    holdout = result_of(patterns.linear_holdout, data_dir).to_pandas()
    split = result_of(features.random_split, data_dir).to_pandas()
    hourly_features = run_reference_query("compact_features", data_dir)
    merged = holdout.merge(split, on=[*HOUR_KEY, "subset"]).merge(
        hourly_features, on=[*HOUR_KEY, "power_w"]
    )
    assert len(merged) == len(holdout) == len(hourly_features)
    for _, pdf in merged.groupby("terminal_id"):
        train = pdf[pdf.subset == "train"]
        test = pdf[pdf.subset == "test"]
        expected = build_design_matrix(test, CONDITIONS) @ fit_least_squares(
            train, CONDITIONS
        )
        assert len(test) == -(-len(pdf) // 5)
        assert train.pred_power_w.isna().all()
        assert test.pred_power_w.to_numpy() == approx(expected, nan_ok=True)
        assert test.residual_w.to_numpy() == approx(
            test.power_w.to_numpy() - expected, nan_ok=True
        )


def test_per_terminal_clusters_and_exact_silhouette(result_of, data_dir):
    clustered = result_of(patterns.cluster_conditions, data_dir).to_pandas()
    scores = (
        result_of(patterns.cluster_silhouette, data_dir)
        .to_pandas()
        .set_index("terminal_id")
    )
    assert (
        len(clustered)
        == run_reference_query("hourly_rollup_compact", data_dir).ambient_c.count()
    )
    assert set(scores.index) == set(clustered.terminal_id)
    for terminal_id, pdf in clustered.groupby("terminal_id"):
        points = pdf[CONDITIONS].to_numpy(float)
        labels = pdf.cluster_id.to_numpy()
        assert_valid_clusters(points, labels, pdf.filter(like="centre_").to_numpy())
        num_clusters = labels.max() + 1
        mean_score = (
            silhouette_scores(points, labels).mean()
            if 1 < num_clusters < len(pdf)
            else np.nan
        )
        assert list(scores.loc[terminal_id]) == approx(
            [len(pdf), num_clusters, mean_score], nan_ok=True
        )


def test_load_regime_clusters_and_approx_silhouette(result_of, data_dir):
    hourly_features = run_reference_query("compact_features", data_dir)
    clustered = (
        result_of(patterns.cluster_load_regimes, data_dir)
        .to_pandas()
        .merge(hourly_features, on=HOUR_KEY)
    )
    points = clustered[REGIME].to_numpy(float)
    labels = clustered.cluster_id.to_numpy()
    assert len(clustered) == len(hourly_features)
    assert_valid_clusters(
        points, labels, clustered.filter(like="centre_").to_numpy()[:, ::-1]
    )
    exact_scores = silhouette_scores(points, labels)
    estimates = result_of(patterns.approx_silhouette, data_dir).to_pylist()
    assert len(estimates) == 4
    for row in estimates:
        scores = (
            exact_scores
            if row["cluster_id"] is None
            else exact_scores[labels == row["cluster_id"]]
        )
        assert (row["row_count"], row["silhouette"]) == (
            len(scores),
            approx(scores.mean(), abs=0.002),
        )


@pytest.mark.parametrize("max_error", [0.02, 0.5])
def test_approx_silhouette_on_overlapping_heavy_tailed_clusters(
    spark, monkeypatch, max_error
):
    monkeypatch.setattr(silhouette, "CELLS_PER_BLOCK", 900)
    rng = np.random.default_rng(1)
    labels = rng.choice(3, 4000, p=[0.8, 0.15, 0.05])
    points = rng.standard_t(3, (4000, 3)) + 2 * labels[:, None]
    df = spark.createDataFrame(
        pd.DataFrame(points, columns=REGIME).assign(cluster_id=labels)
    )
    exact_scores = silhouette_scores(points, labels)
    for label, _, estimate in silhouette.approx_silhouette(
        df, REGIME, max_error
    ).collect():
        scores = exact_scores if label is None else exact_scores[labels == label]
        assert estimate == approx(scores.mean(), abs=0.02)


@pytest.mark.parametrize(
    "cluster", [clustering.cluster_each_terminal, clustering.cluster_all_terminals]
)
def test_two_distinct_points_form_two_clusters(spark, cluster):
    assert column(cluster(series(spark, x=[5, 1, 5, 5]), ["x"]), "cluster_id") == [
        1,
        0,
        1,
        1,
    ]
