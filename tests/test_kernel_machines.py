"""Kernel machines against an exact solver of the dual problem, written out for the test."""

import itertools

import numpy as np
import pytest

from bazaarlake.operators import models
from bazaarlake.plans import model_jobs


def exact_dual(kernel, sign, linear, c, steps=400_000):
    """Coefficients and intercept: the most violating pair is moved until none violates by 0.001 (sequential minimal optimisation)."""
    a, gradient, n = np.zeros(len(sign)), linear.copy(), len(kernel)
    for _ in range(steps):
        score = -sign * gradient
        up = np.where((sign > 0) & (a < c) | (sign < 0) & (a > 0), score, -np.inf)
        down = np.where((sign > 0) & (a > 0) | (sign < 0) & (a < c), score, np.inf)
        i, j = up.argmax(), down.argmin()
        if up[i] - down[j] < 1e-3:
            break
        ki, kj = kernel[i % n], kernel[j % n]
        step = (up[i] - down[j]) / max(ki[i % n] + kj[j % n] - 2 * ki[j % n], 1e-12)
        step = min(step, c - a[i] if sign[i] > 0 else a[i], a[j] if sign[j] > 0 else c - a[j])
        a[i] += sign[i] * step
        a[j] -= sign[j] * step
        gradient += step * sign * np.tile(ki - kj, len(sign) // n)
    return (a * sign).reshape(-1, n).sum(0), (up[i] + down[j]) / 2


def gaussian(x, y, gamma):
    return np.exp(-gamma * ((x[:, None] - y[None]) ** 2).sum(-1))


def scaled(train, test):
    x, y = (np.array(t[models.FEATS], np.float64) for t in (train, test))
    spread = np.where(x.std(0) > 0, x.std(0), 1)
    return (x - x.mean(0)) / spread, (y - x.mean(0)) / spread


@pytest.fixture(scope="module")
def splits(spark, sf_small):
    return {name: tuple(t.toPandas() for t in split(spark, sf_small)) for name, split in (("revenue", model_jobs.revenue_sets), ("rating_class", model_jobs.rating_sets))}


def test_regression_is_near_the_exact_machine(spark, splits):
    train, test = splits["revenue"]
    x, z = scaled(train, test)
    y, actual = train["revenue"].to_numpy(float), test["revenue"].to_numpy(float)
    target = (y - y.mean()) / y.std()
    kernel = gaussian(x, x, 0.001)
    weights, shift = exact_dual(kernel, np.repeat([1.0, -1.0], len(x)), np.concatenate([0.1 - target, 0.1 + target]), 100.0)
    exact = (gaussian(z, x, 0.001) @ weights + shift) * y.std() + y.mean()
    found = models.svr_regress(spark.createDataFrame(train), spark.createDataFrame(test))[0].toPandas()
    r2 = [1 - ((a - p) ** 2).sum() / ((a - a.mean()) ** 2).sum() for a, p in ((actual, exact), (found["actual"], found["prediction"]))]
    assert r2[1] == pytest.approx(r2[0], abs=0.05)


def test_classification_is_near_the_exact_machines(spark, splits):
    train, test = splits["rating_class"]
    x, z = scaled(train, test)
    gamma, label = 1 / (x.shape[1] * x.var()), train["rating_class"].to_numpy(str)
    votes = {c: np.zeros(len(z)) for c in sorted(set(label))}
    for a, b in itertools.combinations(votes, 2):
        own = (label == a) | (label == b)
        sign = np.where(label[own] == a, 1.0, -1.0)
        weights, shift = exact_dual(gaussian(x[own], x[own], gamma), sign, -np.ones(own.sum()), 1.0)
        first = gaussian(z, x[own], gamma) @ weights + shift > 0
        votes[a] += first
        votes[b] += ~first
    exact = np.array(list(votes))[np.argmax(list(votes.values()), 0)]
    found = models.svm_classify(spark.createDataFrame(train), spark.createDataFrame(test))[0].toPandas()
    accuracy = (exact == test["rating_class"].to_numpy(str)).mean()
    assert (found["actual"] == found["prediction"]).mean() == pytest.approx(accuracy, abs=0.03)
