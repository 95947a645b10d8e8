"""Revenue regressors and rating-class classifiers.

Tree ensembles and least squares are MLlib estimators; the networks use the
data-parallel trainer, which makes a few passes over the data instead of
one Spark job per optimiser step; the kernel machines are fitted on landmark
features; k-NN is an exact neighbour join.  Every model function takes the training and
test rows (``row_index``, the eight features and the target) and returns one
row per test row: row_index, actual, prediction.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from bazaarlake.functions.measures import RATING_CLASSES
from bazaarlake.operators import kernel_machines, training
from bazaarlake.operators.features import SUPERVISED_FEATURES, standardize
from bazaarlake.operators.neighbors import knn
from bazaarlake.sources.tables import ensure_checkpoint_dir

FEATS = list(SUPERVISED_FEATURES)
CLASSES = sorted(label for _, label in RATING_CLASSES)
SEED = 42
# Rows that one task of a tree ensemble takes before there are more tasks than run at once.
TREE_TASK_ROWS = 500_000


def _gathered(train: DataFrame) -> DataFrame:
    """The rows in no more tasks than run at once, or of about ``TREE_TASK_ROWS`` rows.

    For every level of the trees each task hands on statistics of all nodes,
    whose size does not depend on its rows.
    """
    return train.coalesce(max(train.sparkSession.sparkContext.defaultParallelism, math.ceil(train.count() / TREE_TASK_ROWS)))


def _assemble(df: DataFrame, cols: Sequence[str] = FEATS) -> DataFrame:
    return VectorAssembler(inputCols=list(cols), outputCol="features").transform(df)


def _scaled(train: DataFrame, test: DataFrame, cols: Sequence[str] = FEATS) -> tuple[DataFrame, DataFrame]:
    """z-score train and test features with the training mean and population std."""
    return standardize(train, train, cols), standardize(train, test, cols)


# --- regressors -------------------------------------------------------------------


def _regression_out(pred: DataFrame, target: str = "revenue") -> DataFrame:
    return pred.select("row_index", F.col(target).alias("actual"), F.col("prediction").cast("double").alias("prediction"))


def rf_regress(train: DataFrame, test: DataFrame, target: str = "revenue"):
    """Random forest, 100 trees, depth 10, all features at each split."""
    model = RandomForestRegressor(
        labelCol=target, numTrees=100, maxDepth=10, featureSubsetStrategy="all", seed=SEED
    ).fit(_assemble(_gathered(train)))
    return _regression_out(model.transform(_assemble(test)), target), model


def gbt_regress(train: DataFrame, test: DataFrame, target: str = "revenue"):
    """Gradient boosting with squared loss: 100 stages, rate 0.1, depth 3."""
    model = GBTRegressor(
        labelCol=target, maxIter=100, stepSize=0.1, maxDepth=3, lossType="squared",
        subsamplingRate=1.0, featureSubsetStrategy="all", seed=SEED,
    ).fit(_assemble(_gathered(train)))
    return _regression_out(model.transform(_assemble(test)), target), model


def linear_regress(train: DataFrame, test: DataFrame, target: str = "revenue"):
    """Ordinary least squares with intercept (normal equations, no penalty)."""
    model = LinearRegression(
        labelCol=target, regParam=0.0, elasticNetParam=0.0, solver="normal", standardization=False, fitIntercept=True
    ).fit(_assemble(train))
    return _regression_out(model.transform(_assemble(test)), target), model


def _target_scale(train: DataFrame, target: str) -> tuple[float, float]:
    row = train.agg(F.avg(target).alias("m"), F.stddev_pop(target).alias("s")).first()
    return float(row.m or 0.0), float(row.s or 1.0) or 1.0


def _predict_udf(fn, params):
    @F.pandas_udf(DoubleType())
    def predict(*cols: pd.Series) -> pd.Series:
        x = np.column_stack([c.to_numpy(dtype=np.float64) for c in cols])
        return pd.Series(fn(params, x))

    return predict


def mlp_regress(train: DataFrame, test: DataFrame, target: str = "revenue", hidden=(100, 50), rounds: int = 20):
    """Feed-forward ReLU network on z-scored features and target
    (20 rounds of 10 local epochs on the data-parallel trainer)."""
    tr, te = _scaled(train, test)
    mean, std = _target_scale(train, target)
    tr = tr.withColumn("_y", (F.col(target) - mean) / std)
    init = training.mlp_init([len(FEATS), *hidden, 1], SEED)
    params = training.fit_data_parallel(tr, FEATS, ["_y"], init, training.mlp_squared_loss, rounds=rounds, local_epochs=10)

    def fwd(p, x):
        return training.mlp_forward(p, x)[0][:, 0] * std + mean

    pred = te.withColumn("prediction", _predict_udf(fwd, params)(*[F.col(c) for c in FEATS]))
    return _regression_out(pred, target), params


def svr_regress(train: DataFrame, test: DataFrame, target: str = "revenue", c_reg: float = 100.0, gamma: float = 0.001, epsilon: float = 0.1):
    """Support-vector regression with a Gaussian kernel on z-scored features and target."""
    tr, te = _scaled(train, test)
    mean, std = _target_scale(train, target)
    kernel = kernel_machines.kernel_features(tr, FEATS, gamma)
    weights = kernel_machines.fit_machines(tr.withColumn("_y", (F.col(target) - mean) / std), FEATS, ["_y"], kernel, c_reg, epsilon)

    def fwd(w, x):
        return kernel(x) @ w[0] * std + mean

    pred = te.withColumn("prediction", _predict_udf(fwd, weights)(*[F.col(c) for c in FEATS]))
    return _regression_out(pred, target), weights


def _with_unique_ids(df: DataFrame) -> DataFrame:
    """Give every row a unique ``_id`` that stays fixed between evaluations."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.withColumn("_id", F.monotonically_increasing_id()).checkpoint(eager=True)


def knn_regress(train: DataFrame, test: DataFrame, target: str = "revenue", k: int = 5):
    """Mean target of the k nearest training rows (ties to the lower row_index)."""
    tr, te = _scaled(train, test)
    te = _with_unique_ids(te)
    ref = tr.select(F.col("row_index").alias("_id"), *FEATS, F.col(target).alias("_t"))
    nn = knn(te.select("_id", *FEATS), ref, FEATS, k, "_t")
    pred = nn.groupBy("qid").agg(F.avg("payload").alias("prediction"))
    out = te.join(pred, te["_id"] == pred["qid"]).select("row_index", F.col(target).alias("actual"), "prediction")
    return out, None


# --- classifiers ------------------------------------------------------------------

def _class_index():
    return F.create_map(*[x for i, c in enumerate(CLASSES) for x in (F.lit(c), F.lit(float(i)))])


def _class_name():
    return F.create_map(*[x for i, c in enumerate(CLASSES) for x in (F.lit(float(i)), F.lit(c))])


def _indexed(df: DataFrame, label: str) -> DataFrame:
    return df.withColumn("_label", _class_index()[F.col(label)])


def _class_out(pred: DataFrame, label: str) -> DataFrame:
    name = _class_name()[F.col("prediction").cast("double")]
    return pred.select("row_index", F.col(label).alias("actual"), name.alias("prediction"))


def rf_classify(train: DataFrame, test: DataFrame, label: str = "rating_class"):
    """Random forest of 100 trees grown to MLlib's deepest (30 levels).

    1024 bins let splits fall on every distinct two-decimal rating.
    """
    model = RandomForestClassifier(
        labelCol="_label", numTrees=100, maxDepth=30, maxBins=1024, featureSubsetStrategy="sqrt", seed=SEED
    ).fit(_assemble(_indexed(_gathered(train), label)))
    return _class_out(model.transform(_assemble(test)), label), model


def mlp_classify(train: DataFrame, test: DataFrame, label: str = "rating_class", hidden=(50, 25), rounds: int = 20):
    """Feed-forward ReLU network with a softmax output on z-scored features,
    trained by the data-parallel trainer (20 rounds of 10 local epochs)."""
    tr, te = _scaled(train, test)
    onehot = [(F.col(label) == c).cast("double").alias(f"_y{i}") for i, c in enumerate(CLASSES)]
    tr = tr.select("*", *onehot)
    init = training.mlp_init([len(FEATS), *hidden, len(CLASSES)], SEED)
    params = training.fit_data_parallel(
        tr, FEATS, [f"_y{i}" for i in range(len(CLASSES))], init, training.mlp_softmax_loss,
        rounds=rounds, local_epochs=10,
    )

    def fwd(p, x):
        return np.argmax(training.mlp_forward(p, x)[0], axis=1).astype(np.float64)

    pred = te.withColumn("prediction", _predict_udf(fwd, params)(*[F.col(c) for c in FEATS]))
    return _class_out(pred, label), params


def svm_classify(train: DataFrame, test: DataFrame, label: str = "rating_class", c_reg: float = 1.0):
    """Support-vector classification with a Gaussian kernel: one machine per pair of classes, which vote.

    gamma = 1 / (features x variance of all training feature values), the
    usual scale default, measured on the z-scored training features. Equal
    votes go to the first class.
    """
    tr, te = _scaled(train, test)
    long = tr.select(F.explode(F.array(*[F.col(c) for c in FEATS])).alias("v"))
    var = long.agg(F.var_pop("v")).first()[0] or 1.0
    pairs = list(itertools.combinations(range(len(CLASSES)), 2))
    sides = [F.when(F.col(label) == CLASSES[a], 1.0).when(F.col(label) == CLASSES[b], -1.0).alias(f"_y{i}") for i, (a, b) in enumerate(pairs)]
    kernel = kernel_machines.kernel_features(tr, FEATS, 1.0 / (len(FEATS) * var))
    weights = kernel_machines.fit_machines(tr.select("*", *sides), FEATS, [f"_y{i}" for i in range(len(pairs))], kernel, c_reg)
    # A class without training rows gets no votes.
    known = {r[0] for r in tr.select(label).distinct().collect()}

    def fwd(w, x):
        first = kernel(x) @ w.T > 0
        votes = np.zeros((len(x), len(CLASSES)))
        for i, (a, b) in enumerate(pairs):
            votes[:, a] += first[:, i]
            votes[:, b] += ~first[:, i]
        votes[:, [c not in known for c in CLASSES]] = -1
        return np.argmax(votes, axis=1).astype(np.float64)

    pred = te.withColumn("prediction", _predict_udf(fwd, weights)(*[F.col(c) for c in FEATS]))
    return _class_out(pred, label), weights


def knn_classify(train: DataFrame, test: DataFrame, label: str = "rating_class", k: int = 7):
    """Majority class of the k nearest training rows; ties to the first class."""
    tr, te = _scaled(train, test)
    te = _with_unique_ids(te)
    ref = tr.select(F.col("row_index").alias("_id"), *FEATS, F.col(label).alias("_t"))
    nn = knn(te.select("_id", *FEATS), ref, FEATS, k, "_t", "string")
    votes = nn.groupBy("qid", "payload").agg(F.count(F.lit(1)).alias("n"))
    pred = votes.groupBy("qid").agg(F.min_by("payload", F.struct(-F.col("n"), F.col("payload"))).alias("prediction"))
    out = te.join(pred, te["_id"] == pred["qid"]).select("row_index", F.col(label).alias("actual"), "prediction")
    return out, None


# --- scores -----------------------------------------------------------------------


def regression_metrics(pred: DataFrame) -> DataFrame:
    """test_rows, R-squared and RMSE of (actual, prediction) rows."""
    sse = F.sum((F.col("actual") - F.col("prediction")) ** 2)
    # Total sum of squares from Spark's numerically stable central moments.
    sst = F.var_pop("actual") * F.count(F.lit(1))
    return pred.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.when(sst > 0, F.lit(1.0) - sse / sst).alias("r2"),
        F.sqrt(sse / F.count(F.lit(1))).alias("rmse"),
    )


def classification_accuracy(pred: DataFrame) -> DataFrame:
    """test_rows, correct_rows and accuracy of (actual, prediction) rows."""
    correct = F.count_if(F.col("actual") == F.col("prediction"))
    return pred.agg(
        F.count(F.lit(1)).alias("test_rows"),
        correct.alias("correct_rows"),
        (correct / F.count(F.lit(1))).cast("double").alias("accuracy"),
    )


def feature_importance(model, names: Sequence[str] = FEATS) -> list[tuple[int, str, float]]:
    """Impurity importances of a tree ensemble, ranked (ties by name)."""
    imp = model.featureImportances.toArray()
    total = float(imp.sum()) or 1.0
    pairs = sorted(((float(v) / total, n) for n, v in zip(names, imp)), key=lambda t: (-t[0], t[1]))
    return [(i + 1, n, v) for i, (v, n) in enumerate(pairs)]


def best_by_score(board: DataFrame, order: dict[str, int]) -> DataFrame:
    """Highest score per model type; ties go to the model listed first."""
    rank = F.create_map(*[x for name, i in order.items() for x in (F.lit(name), F.lit(i))])
    w = Window.partitionBy("model_type").orderBy(F.desc("score"), rank[F.col("model_name")])
    return board.withColumn("_r", F.row_number().over(w)).where("_r = 1").select("model_type", "model_name", "score")
