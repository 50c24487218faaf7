"""Tests for logistic regression convergence and the number of passes over the data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from holdfast.learning import linear
from holdfast.schema import LABEL
from tests.support import minimize_logistic_objective, logistic_objective


def test_unscaled_collinear_features_converge_in_few_passes(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(3, 1, (2_000, 6)) @ np.triu(np.ones((6, 6)))
    y = x[:, 0] - x[:, 1] + rng.logistic(size=len(x)) > -1.5
    x *= 10.0 ** np.arange(-2, 4)
    x = np.column_stack([x, x[:, 5] - x[:, 4]])
    df = spark.createDataFrame(
        pd.DataFrame(x, columns=list("abcdefg")).assign(**{LABEL: y.astype(int)})
    )

    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "logistic")
    try:
        fit = linear.fit_logistic(df, list(map(col, "abcdefg")), np.bincount(y))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 1 <= len(sc.statusTracker().getJobIdsForGroup("logistic")) <= 12
    assert fit.objective == pytest.approx(
        logistic_objective(x, y, fit.intercept, fit.weights), rel=1e-9
    )
    assert fit.objective == pytest.approx(minimize_logistic_objective(x, y), rel=1e-9)


def test_wide_model_fallback_matches_newton_solver(spark, monkeypatch):
    df = spark.range(100, numPartitions=2).selectExpr(
        "id % 7 + id / 20 AS x", f"int(id >= 70) AS {LABEL}"
    )
    newton_fit = linear.fit_logistic(df, [col("x")], (70, 30), balanced=False)
    monkeypatch.setattr(linear, "MAX_NEWTON_FEATURES", 0)
    fallback_fit = linear.fit_logistic(df, [col("x")], (70, 30), balanced=False)
    assert [fallback_fit.intercept, *fallback_fit.weights] == pytest.approx(
        [newton_fit.intercept, *newton_fit.weights], rel=1e-5
    )
