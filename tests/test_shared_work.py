"""Long jobs share out their work, and do each part of it once."""

import threading

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from bazaarlake.operators import features, models
from bazaarlake.operators.pairwise import distance_sums, partial_sums
from bazaarlake.plans import model_jobs, segmentation


def _calls(monkeypatch, module, name):
    seen, real = [], getattr(module, name)
    monkeypatch.setattr(module, name, lambda *args, **kwargs: seen.append(name) or real(*args, **kwargs))
    return seen


def test_training_rows_are_dealt_over_tasks(spark, monkeypatch, sf_small):
    monkeypatch.setattr(model_jobs, "TASK_ROWS", 400)
    for train, test in (model_jobs.revenue_sets(spark, sf_small), model_jobs.rating_sets(spark, sf_small)):
        sizes = [r["n"] for r in train.groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)).alias("n")).collect()]
        assert len(sizes) == -(-(train.count() + test.count()) // 400)
        assert max(sizes) <= 400


def test_distance_sums_leave_a_task_once_per_point_and_label(spark):
    rng = np.random.default_rng(5)
    rows = pd.DataFrame({"_id": range(600), "x": rng.normal(size=600), "y": rng.normal(size=600), "label": rng.integers(0, 3, 600), "w": 1})
    points = spark.createDataFrame(rows).withColumn("label", F.col("label").cast("int"))
    # Blocks of 10 points: one sum for each pair of blocks would be 600 x 60 rows.
    assert partial_sums(points, ["x", "y"], block_size=10).count() < 600 * 3 * 2 * 7
    got = distance_sums(points, ["x", "y"], block_size=10).toPandas().pivot(index="qid", columns="label", values="dsum").sort_index().to_numpy()
    xy = rows[["x", "y"]].to_numpy()
    apart = np.sqrt(((xy[:, None] - xy[None]) ** 2).sum(2))
    assert got == pytest.approx(apart @ np.eye(3)[rows["label"]], rel=1e-9)


def test_revenue_training_splits_once(spark, monkeypatch, tiny):
    monkeypatch.setattr(model_jobs, "REGRESSORS", (("Random Forest", models.rf_regress),))
    splits = _calls(monkeypatch, model_jobs, "revenue_sets")
    assert model_jobs.revenue_model_training(spark, tiny).count() == 1
    assert len(splits) == 1


def test_trees_grow_in_no_more_tasks_than_run_at_once(spark):
    rows = spark.range(1000).repartition(40)
    gathered = models._gathered(rows)
    assert gathered.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert gathered.count() == 1000


def test_each_row_keeps_its_own_cluster(spark):
    rows = [(1, "a", 10, 4.0, 1, 0), (1, "b", 90, 4.0, 1, 0), (2, "c", 95, 4.0, 1, 0)]
    clean = spark.createDataFrame(rows, "row_index bigint, name string, price int, rating_average double, quantity_sold int, favourite_count int")
    found = segmentation.clustered(clean, F.when(F.col("z_price") > 0, 1).otherwise(0))
    assert found.columns == [*clean.columns, "cluster"]
    assert sorted((r.name, r.cluster) for r in found.collect()) == [("a", 0), ("b", 1), ("c", 1)]


def test_models_of_both_kinds_share_their_feature_rows(spark, monkeypatch, tiny):
    monkeypatch.setattr(model_jobs, "REGRESSORS", (("KNN", models.knn_regress),))
    monkeypatch.setattr(model_jobs, "CLASSIFIERS", (("KNN", models.knn_classify),))
    prepared = _calls(monkeypatch, features, "supervised_features")
    assert {r.model_type for r in model_jobs.best_models(spark, tiny).collect()} == {"Regression", "Classification"}
    assert len(prepared) == 1


def test_models_are_trained_at_the_same_time(spark, monkeypatch, tiny):
    both = threading.Barrier(2, timeout=60)

    def waits_for_another(train, test):
        both.wait()
        return test.select("row_index", F.col("revenue").alias("actual"), F.col("revenue").alias("prediction")), None

    monkeypatch.setattr(model_jobs, "REGRESSORS", (("SVR", waits_for_another), ("KNN", waits_for_another)))
    found = model_jobs._score_regressors(*model_jobs.revenue_sets(spark, tiny))[0]
    assert [(r[1], r[2]) for r in found] == [("SVR", 1.0), ("KNN", 1.0)]
