"""The data-parallel networks, and column profiles of long and tied texts."""

import numpy as np
import pandas as pd
import pytest

from bazaarlake.operators import models
from bazaarlake.plans import model_jobs


def test_regression_network_beats_the_mean(spark, sf_small):
    train, test = model_jobs.revenue_sets(spark, sf_small)
    scores = models.regression_metrics(models.mlp_regress(train, test)[0]).first()
    assert scores.test_rows == test.count()
    assert 0 < scores.r2 <= 1


def test_classification_network_beats_the_most_common_class(spark, sf_small):
    train, test = model_jobs.rating_sets(spark, sf_small)
    found = models.mlp_classify(train, test)[0].toPandas()
    assert (found["actual"] == found["prediction"]).mean() > found["actual"].value_counts(normalize=True).max() + 0.05
