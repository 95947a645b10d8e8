"""Approximate and sampled queries against their exact forms, and the
models against constant predictors, on the small tables."""


import pytest
from pyspark.sql import functions as F

from bazaarlake.operators import cleaning, features, models, olap
from bazaarlake.plans import model_jobs
from bazaarlake.sources.tables import listings

Z = list(features.CLUSTER_Z)


@pytest.fixture(scope="module")
def clean(spark, sf_small):
    return cleaning.clean_listings(listings(spark, sf_small)).cache()


def test_approximate_quartiles_are_actual_ratings_near_the_rank(clean):
    approx = {r.fulfillment_type: r for r in olap.rating_quantiles_approx(clean).collect()}
    rated = clean.where((F.col("fulfillment_type") != "") & F.col("rating_average").isNotNull())
    for ft, row in approx.items():
        values = sorted(r.rating_average for r in rated.where(F.col("fulfillment_type") == ft).collect())
        n = len(values)
        for p, got in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert got in values
            target = p * (n - 1)
            ranks = [i for i, v in enumerate(values) if v == got]
            assert min(abs(i - target) for i in ranks) <= max(1, 0.01 * n)


def test_approximate_distinct_sellers_within_five_percent(clean):
    approx = {r.category_key: r.sellers_approx for r in olap.distinct_sellers_approx(clean).collect()}
    keyed = clean.withColumn("k", olap.category_key(F.col("category")))
    exact = {r.k: r.n for r in keyed.groupBy("k").agg(F.count_distinct("current_seller").alias("n")).collect()}
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n + 1


def test_regressors_beat_the_mean(spark, sf_small):
    train, test = model_jobs.revenue_sets(spark, sf_small)
    for fn in (models.rf_regress, models.gbt_regress, models.knn_regress, models.linear_regress):
        pred, _ = fn(train, test)
        m = models.regression_metrics(pred).first()
        assert m.test_rows == test.count()
        assert 0 < m.r2 <= 1


def test_forest_classifier_is_nearly_perfect(spark, sf_small):
    train, test = model_jobs.rating_sets(spark, sf_small)
    pred, _ = models.rf_classify(train, test)
    assert models.classification_accuracy(pred).first().accuracy >= 0.95


def test_feature_importances_sum_to_one(spark, tiny):
    train, test = model_jobs.revenue_sets(spark, tiny)
    _, model = models.rf_regress(train, test)
    ranked = models.feature_importance(model)
    assert [r[0] for r in ranked] == list(range(1, 9))
    assert sum(r[2] for r in ranked) == pytest.approx(1.0, abs=1e-9)
    assert all(r[2] >= 0 for r in ranked)
