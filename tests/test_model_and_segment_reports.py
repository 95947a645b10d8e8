"""Reports built on several models or on a clustering, on the smallest tables."""

import glob
import os

import numpy as np
import pytest

from bazaarlake.operators import features, models
from bazaarlake.plans import model_jobs, segmentation
from bazaarlake.sources.tables import shared_root


def _written(spark, job, name):
    """Path of ``name`` in the latest run folder of ``job``."""
    runs = glob.glob(os.path.join(shared_root(spark), "bazaarlake_runs", f"{job}-*"))
    return os.path.join(max(runs, key=os.path.getmtime), name)


def test_leaderboard_lists_nine_models(spark, tiny):
    board = model_jobs.model_leaderboard(spark, tiny).collect()
    assert len({(r.model_type, r.model_name) for r in board}) == len(board) == 9
    assert all(r.score <= 1 and r.metric == {"Regression": "R2", "Classification": "Accuracy"}[r.model_type] for r in board)
    assert all(r.score >= 0 for r in board if r.metric == "Accuracy")
    assert glob.glob(os.path.join(_written(spark, "leaderboard", "model_leaderboard_csv"), "*.csv*"))


def test_best_model_of_each_type_with_ties_in_listing_order(spark):
    rows = [("Regression", "KNN", 0.5, "R2"), ("Regression", "SVR", 0.5, "R2"), ("Regression", "Random Forest", -1.0, "R2"),
            ("Classification", "SVM", 0.9, "Accuracy"), ("Classification", "Random Forest", 0.9, "Accuracy")]
    board = spark.createDataFrame(rows, "model_type string, model_name string, score double, metric string")
    best = {(r.model_type, r.model_name, r.score) for r in models.best_by_score(board, model_jobs.MODEL_ORDER).collect()}
    assert best == {("Regression", "SVR", 0.5), ("Classification", "Random Forest", 0.9)}


def test_residuals_of_the_best_regressor(spark, tiny):
    rows = model_jobs.actual_vs_predicted(spark, tiny).collect()
    _, test = model_jobs.revenue_sets(spark, tiny)
    assert sorted((r.row_index, r.actual) for r in rows) == sorted((r.row_index, r.revenue) for r in test.collect())
    assert all(r.residual == r.actual - r.prediction for r in rows)
    assert len({r.model_name for r in rows}) == 1


def test_noise_summary_counts_rows(spark):
    labels = spark.createDataFrame([(-1,), (0,), (0,), (2,)], "dbscan_cluster int")
    assert tuple(segmentation.noise_summary_of(labels).first()) == (2, 1, 25.0, 3, 75.0)


@pytest.fixture(scope="module")
def points(spark, tiny):
    return segmentation.clustering_features(spark, tiny).toPandas()


def test_dbscan_export_holds_every_labelled_row(spark, tiny, points):
    found = segmentation.dbscan_segmentation_export(spark, tiny).toPandas()
    x = points[segmentation.Z].to_numpy()
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    eps = np.quantile(np.sort(d, axis=1)[:, 4], 0.9)
    assert found["eps"].to_numpy() == pytest.approx(eps, abs=1e-9)
    near = d <= found["eps"].iloc[0] + 1e-12
    core = near.sum(1) >= 5
    label = dict(zip(found["row_index"], found["dbscan_cluster"]))
    labels = np.array([label[i] for i in points["row_index"]])
    assert ((labels == -1) == ~(near & core[None]).any(1)).all()
    summary = spark.read.parquet(_written(spark, "dbscan_export", "noise_summary")).first()
    assert (summary.noise_rows, summary.valid_rows) == ((labels == -1).sum(), (labels >= 0).sum())


def test_kmeans_export_labels_each_row_by_its_nearest_centre(spark, tiny, points):
    found = segmentation.kmeans_segmentation_export(spark, tiny).toPandas()
    label = dict(zip(found["row_index"], found["cluster"]))
    labels = np.array([label[i] for i in points["row_index"]])
    x = points[list(features.CLUSTER_Z)].to_numpy()
    assert set(labels) == set(range(labels.max() + 1))
    d = np.sqrt(((x[:, None] - np.array([x[labels == c].mean(0) for c in range(labels.max() + 1)])[None]) ** 2).sum(-1))
    assert (d[np.arange(len(x)), labels] <= d.min(1) + 1e-9).all()
    scores = spark.read.parquet(_written(spark, "kmeans_export", "silhouette_by_k")).toPandas()
    assert sorted(scores["k"]) == [2, 3, 4, 5, 6, 7]
    assert scores.loc[scores["chosen"], "k"].item() == labels.max() + 1 == scores.sort_values(["silhouette", "k"], ascending=[False, True])["k"].iloc[0]
