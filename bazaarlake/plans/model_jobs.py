"""Model training jobs: five revenue regressors, four rating classifiers,
their scores, the leaderboard and the reports around the best models."""

from __future__ import annotations

import math
import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlake.operators import cleaning, features, models
from bazaarlake.sources.csv_io import write_csv
from bazaarlake.sources.tables import ensure_checkpoint_dir, listings, new_run_dir
from bazaarlake.sources.warehouse_store import Warehouse

REGRESSORS = (
    ("Random Forest", models.rf_regress),
    ("Gradient Boosting", models.gbt_regress),
    ("Neural Network", models.mlp_regress),
    ("SVR", models.svr_regress),
    ("KNN", models.knn_regress),
)
CLASSIFIERS = (
    ("Random Forest", models.rf_classify),
    ("Neural Network", models.mlp_classify),
    ("SVM", models.svm_classify),
    ("KNN", models.knn_classify),
)
# Listing order of the models, used to break score ties.
MODEL_ORDER = {"Random Forest": 0, "Gradient Boosting": 1, "Neural Network": 2, "SVR": 3, "SVM": 3, "KNN": 4}
# A training task holds about so many rows.
TASK_ROWS = 16_384
MODELS_AT_ONCE = 3


def _materialized(df: DataFrame) -> DataFrame:
    """Rows written once to the checkpoint folder (a split, or a model's
    predictions), so every model, score and report reads the same rows
    without recomputing them, and lineage stays short."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _supervised(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows, materialised: a split reads them several times to count, range and number them."""
    return _materialized(features.supervised_features(cleaning.clean_listings(listings(spark, tables_dir))))


def _spread(split: DataFrame) -> DataFrame:
    """The rows dealt over many tasks of about ``TASK_ROWS`` rows, in a fixed order.

    Rows are few bytes but much work to train on; partitions sized by their
    bytes would leave all of it to a few tasks.
    """
    tasks = math.ceil(split.count() / TASK_ROWS)
    if tasks <= 1:
        return split
    return split.repartition(tasks, "row_index").sortWithinPartitions("row_index")


def _parted(split: DataFrame) -> tuple[DataFrame, DataFrame]:
    split = _materialized(_spread(split))
    return split.where(~F.col("is_test")), split.where(F.col("is_test"))


def revenue_sets(spark: SparkSession, tables_dir: str, rows: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Training and test rows of the seeded 80/20 split; ``rows`` are the feature rows where they are known already."""
    return _parted(features.train_test_split(_supervised(spark, tables_dir) if rows is None else rows))


def rating_sets(spark: SparkSession, tables_dir: str, rows: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Training and test rows of the stratified 80/20 split; ``rows`` as in ``revenue_sets``."""
    return _parted(features.stratified_split(_supervised(spark, tables_dir) if rows is None else rows, "rating_class"))


def _regression(fn):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        train, test = revenue_sets(spark, tables_dir)
        return fn(train, test)[0]

    return job


def _classification(fn):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        train, test = rating_sets(spark, tables_dir)
        return fn(train, test)[0]

    return job


def revenue_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random-forest revenue predictions on the test rows."""
    return _regression(models.rf_regress)(spark, tables_dir)


def revenue_gradient_boosting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gradient-boosted revenue predictions on the test rows."""
    return _regression(models.gbt_regress)(spark, tables_dir)


def revenue_neural_net(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Network revenue predictions on the test rows."""
    return _regression(models.mlp_regress)(spark, tables_dir)


def revenue_svr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate RBF SVR revenue predictions on the test rows."""
    return _regression(models.svr_regress)(spark, tables_dir)


def revenue_knn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-nearest-neighbour revenue predictions on the test rows."""
    return _regression(models.knn_regress)(spark, tables_dir)


def revenue_linear_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares revenue predictions on the test rows."""
    return _regression(models.linear_regress)(spark, tables_dir)


def rating_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random-forest rating-class predictions on the test rows."""
    return _classification(models.rf_classify)(spark, tables_dir)


def rating_neural_net(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Network rating-class predictions on the test rows."""
    return _classification(models.mlp_classify)(spark, tables_dir)


def rating_svm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate RBF SVM rating-class predictions on the test rows."""
    return _classification(models.svm_classify)(spark, tables_dir)


def rating_knn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-nearest-neighbour rating-class votes on the test rows."""
    return _classification(models.knn_classify)(spark, tables_dir)


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R-squared and RMSE of the k-NN revenue predictions."""
    return models.regression_metrics(revenue_knn(spark, tables_dir))


def classification_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of the k-NN rating-class predictions."""
    return models.classification_accuracy(rating_knn(spark, tables_dir))


def _scored(jobs: Sequence[tuple]) -> tuple[list[tuple], dict]:
    """Score rows and (predictions, model) of each (model type, name, function, training rows, test rows).

    ``MODELS_AT_ONCE`` models are trained at the same time: each runs many small
    jobs one after the other, which alone leave most task slots idle.
    """

    def score(job: tuple) -> tuple:
        kind, name, fn, train, test = job
        pred, model = fn(train, test)
        pred = _materialized(pred)
        if kind == "Regression":
            m = models.regression_metrics(pred).first()
            return (kind, name, m.r2, "R2", m.rmse), (pred, model)
        return (kind, name, models.classification_accuracy(pred).first().accuracy, "Accuracy", None), (pred, model)

    with ThreadPoolExecutor(MODELS_AT_ONCE) as pool:
        done = list(pool.map(inheritable_thread_target(jobs[0][3].sparkSession)(score), jobs))
    return [row for row, _ in done], {row[:2]: fitted for row, fitted in done}


def _score_regressors(train: DataFrame, test: DataFrame):
    return _scored([("Regression", name, fn, train, test) for name, fn in REGRESSORS])


def _score_rows(spark: SparkSession, tables_dir: str):
    rows = _supervised(spark, tables_dir)
    revenue, rating = revenue_sets(spark, tables_dir, rows), rating_sets(spark, tables_dir, rows)
    regressors = [("Regression", name, fn, *revenue) for name, fn in REGRESSORS]
    return _scored(regressors + [("Classification", name, fn, *rating) for name, fn in CLASSIFIERS])


def _board(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(
        [(t, n, s, m) for t, n, s, m, _ in rows], "model_type string, model_name string, score double, metric string"
    )


def model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All nine model scores; the leaderboard is written as CSV."""
    rows, _ = _score_rows(spark, tables_dir)
    board = _board(spark, rows)
    write_csv(board, os.path.join(new_run_dir(spark, "leaderboard"), "model_leaderboard_csv"))
    return board


def best_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best regressor by R-squared and best classifier by accuracy."""
    rows, _ = _score_rows(spark, tables_dir)
    return models.best_by_score(_board(spark, rows), MODEL_ORDER)


def revenue_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impurity importances of the revenue random forest, ranked."""
    train, test = revenue_sets(spark, tables_dir)
    _, model = models.rf_regress(train, test)
    return spark.createDataFrame(models.feature_importance(model), "rank int, feature string, importance double")


def _best_regressor(train: DataFrame, test: DataFrame):
    rows, fitted = _score_regressors(train, test)
    best = max(rows, key=lambda r: (r[2] if r[2] is not None else float("-inf"), -MODEL_ORDER[r[1]]))
    return rows, fitted, best[1]


def actual_vs_predicted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best regressor's test predictions beside the true revenue."""
    _, fitted, name = _best_regressor(*revenue_sets(spark, tables_dir))
    pred = fitted[("Regression", name)][0]
    return pred.select(
        "row_index", F.lit(name).alias("model_name"), "actual", "prediction",
        (F.col("actual") - F.col("prediction")).alias("residual"),
    )


def revenue_model_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five revenue regressors scored on the seeded test rows.

    Also writes the split, the best regressor's name and test predictions
    and the forest's feature importances under one run folder.
    """
    out = Warehouse(spark, new_run_dir(spark, "revenue_models"))
    train, test = revenue_sets(spark, tables_dir)
    out.overwrite("split", train.select("row_index", "is_test").unionByName(test.select("row_index", "is_test")))
    rows, fitted, best = _best_regressor(train, test)
    out.overwrite("best_predictions", fitted[("Regression", best)][0].withColumn("model_name", F.lit(best)))
    imp = models.feature_importance(fitted[("Regression", "Random Forest")][1])
    out.overwrite("feature_importance", spark.createDataFrame(imp, "rank int, feature string, importance double"))
    return spark.createDataFrame(
        [(n, s, rmse) for _, n, s, _, rmse in rows], "model_name string, r2 double, rmse double"
    )


def rating_model_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four rating classifiers scored on the stratified test rows; the
    nine-model leaderboard is written as CSV."""
    rows, _ = _score_rows(spark, tables_dir)
    board = _board(spark, rows)
    root = new_run_dir(spark, "rating_models")
    write_csv(board, os.path.join(root, "model_leaderboard_csv"))
    Warehouse(spark, root).overwrite("best_models", models.best_by_score(board, MODEL_ORDER))
    return spark.createDataFrame(
        [(n, s) for t, n, s, _, _ in rows if t == "Classification"], "model_name string, accuracy double"
    )


# --- reference statements for the exact models ------------------------------

def _knn_sql(split_cte: str, split_name: str, k: int, target: str, vote: bool) -> str:
    from bazaarlake.operators.features import SUPERVISED_FEATURES
    from bazaarlake.plans.segmentation import SUPERVISED_FEATURES_SQL
    from bazaarlake.plans.sql_text import with_cleaned

    feats = list(SUPERVISED_FEATURES)
    body = SUPERVISED_FEATURES_SQL.split("WITH cleaned AS (", 1)[1]
    sup_select = body[body.index("SELECT row_index,"):]
    stats = ", ".join(f"avg({f}) AS m_{f}, stddev_pop({f}) AS s_{f}" for f in feats)
    z = ", ".join(f"CASE WHEN s_{f} > 0 THEN ({f} - m_{f}) / s_{f} ELSE 0 END AS z_{f}" for f in feats)
    dist = " + ".join(f"(a.z_{f} - b.z_{f}) * (a.z_{f} - b.z_{f})" for f in feats)
    agg = (
        "arg_max(t, (cnt, -rank_t)) AS prediction"
        if vote
        else "avg(t) AS prediction"
    )
    tail = f"""
, sup AS ({sup_select.replace('FROM cleaned', f'FROM {split_name}').replace('SELECT row_index,', 'SELECT row_index, is_test, seq,', 1)})
, st AS (SELECT {stats} FROM sup WHERE NOT is_test)
, z AS (SELECT row_index, is_test, seq, {target} AS y, {z} FROM sup, st)
, d AS (SELECT a.seq AS q, a.row_index, a.y AS actual, b.row_index AS rid, b.y AS t, sqrt({dist}) AS dist
        FROM z a JOIN z b ON a.is_test AND NOT b.is_test)
, top AS (SELECT *, row_number() OVER (PARTITION BY q ORDER BY dist, rid) AS rn FROM d)
"""
    if vote:
        tail += f"""
, votes AS (SELECT q, row_index, actual, t, count(*) AS cnt FROM top WHERE rn <= {k} GROUP BY q, row_index, actual, t)
, voted AS (SELECT *, dense_rank() OVER (ORDER BY t) AS rank_t FROM votes)
SELECT row_index, actual, {agg} FROM voted GROUP BY q, row_index, actual
"""
    else:
        tail += f"SELECT row_index, any_value(actual) AS actual, {agg} FROM top WHERE rn <= {k} GROUP BY q, row_index\n"
    return with_cleaned(split_cte + tail)


def _regression_knn_sql() -> str:
    from bazaarlake.plans.segmentation import _SPLIT_CTE

    return _knn_sql(_SPLIT_CTE, "split", 5, "revenue", vote=False)


def _classification_knn_sql() -> str:
    from bazaarlake.plans.segmentation import _STRATIFIED_CTE

    cte = _STRATIFIED_CTE.replace("SELECT ranked.*, rk <= quota AS is_test", "SELECT ranked.*, rk AS seq_in, rk <= quota AS is_test")
    cte += ", strat2 AS (SELECT *, row_number() OVER (ORDER BY rating_class, seq_in) AS seq FROM strat)\n"
    return _knn_sql(cte, "strat2", 7, "rating_class", vote=True)


REVENUE_KNN_SQL = _regression_knn_sql()
RATING_KNN_SQL = _classification_knn_sql()

REGRESSION_METRICS_SQL = f"""
WITH p AS ({REVENUE_KNN_SQL})
SELECT count(*) AS test_rows,
  CASE WHEN var_pop(actual) * count(*) > 0
       THEN 1 - sum((actual - prediction) * (actual - prediction)) / (var_pop(actual) * count(*)) END AS r2,
  sqrt(sum((actual - prediction) * (actual - prediction)) / count(*)) AS rmse
FROM p
"""

CLASSIFICATION_ACCURACY_SQL = f"""
WITH p AS ({RATING_KNN_SQL})
SELECT count(*) AS test_rows, count(*) FILTER (WHERE actual = prediction) AS correct_rows,
  CAST(count(*) FILTER (WHERE actual = prediction) AS DOUBLE) / count(*) AS accuracy
FROM p
"""
