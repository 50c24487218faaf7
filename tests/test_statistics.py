"""Tests of exact metrics against brute-force and published values, and of estimates against their error bounds."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from holdfast.functions.quality import two_sided_p_value
from holdfast.operators import comparison, correlation, curves, outliers
from holdfast.operators.scaling import ScalingParams
from holdfast.plans import evaluation, evaluation_sql, exploration
from holdfast.schema import BASE_PROBABILITIES, MEASURES
from tests.support import (
    collect_by_key,
    minimize_logistic_objective,
    logistic_objective,
    roc_auc,
    run_sql,
)

parametrize_datasets = pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])


def average_precision(labels: np.ndarray, scores: np.ndarray) -> float:
    return np.mean([labels[scores >= score].mean() for score in scores[labels]])


def make_scored_df(spark, labels: np.ndarray, scores: np.ndarray):
    rows = [(1, *pair) for pair in zip(labels.tolist(), scores.tolist())]
    return spark.createDataFrame(rows, "model int, attrited boolean, score double")


def assert_within_rank_error(row, values: np.ndarray) -> None:
    assert (row.n, row.min_value, row.max_value) == (
        len(values),
        values.min(),
        values.max(),
    )
    for name, quantile in outliers.QUARTILES.items():
        assert (values < row[name]).sum() <= (quantile + 0.001) * row.n + 1
        assert (values <= row[name]).sum() >= (quantile - 0.001) * row.n - 1
    assert (
        row.outliers == ((values < row.lower_bound) | (values > row.upper_bound)).sum()
    )


@pytest.mark.parametrize(
    ("t", "freedom", "p"),
    [
        (0.0, 5, 1.0),
        (1.0, 1, 0.5),
        (-2.228139, 10, 0.05),
        (3.290527, 10**9, 0.001),
        (99.0, 10**6, 0),
    ],
)
def test_p_values_match_t_table(spark, t, freedom, p):
    assert spark.range(1).select(two_sided_p_value(lit(t), lit(freedom))).first()[
        0
    ] == pytest.approx(p, rel=1e-5)


@pytest.fixture
def constant_x(spark):
    """Return a DataFrame whose constant ``x`` gets a tiny variance from rounding when partition moments are merged."""
    return spark.range(77, numPartitions=7).selectExpr(
        "0.1D AS x", "double(id) AS y", "int(id % 3 = 0) AS label"
    )


def test_constant_column_has_null_correlation(constant_x):
    assert (
        correlation.compute_correlations(constant_x, [("x", "y")]).first().correlation
        is None
    )


def test_constant_column_is_scaled_to_zero(constant_x):
    assert {
        row.x
        for row in ScalingParams.standard(constant_x, ["x"]).apply(constant_x).collect()
    } == {0}


def test_constant_column_has_null_t_statistic(constant_x):
    result = comparison.run_t_tests(constant_x, col("label"), ["x"]).first()
    assert (result.churned_std, result.retained_std, result.difference) == (0, 0, 0)
    assert (result.t_statistic, result.p_value, result.cohens_d) == (None, None, 0)


@pytest.mark.usefixtures("as_if_large")
def test_exact_auc_matches_brute_force_with_many_ties(spark):
    rng = np.random.default_rng(2)
    scores = np.where(rng.random(900) < 0.4, 0.5, rng.random(900).round(2))
    labels = rng.random(900) < scores
    actual = curves.compute_exact_auc(
        make_scored_df(spark, labels, scores), ["model"]
    ).first()
    assert (actual.roc_auc, actual.pr_auc) == pytest.approx(
        (roc_auc(labels, scores), average_precision(labels, scores))
    )


def test_scores_in_single_bin_fall_back_to_exact_auc(spark):
    labels = np.arange(200) >= 150
    scores = 0.3 + np.arange(200) * 1e-9
    actual = curves.estimate_auc(
        make_scored_df(spark, labels, scores), ["model"]
    ).first()
    assert (actual.roc_auc, actual.pr_auc) == (1, 1)


@parametrize_datasets
def test_approximate_auc_is_within_error_bounds(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    estimates = collect_by_key(
        evaluation.model_auc_approx(spark, input_dir), "model_id"
    )
    for exact in run_sql(evaluation_sql.EXACT_MODEL_AUC, input_dir).to_pylist():
        estimate = estimates.pop(exact["model_id"])
        assert (estimate.n, estimate.churned) == (exact["n"], exact["churned"])
        assert estimate.roc_auc == pytest.approx(exact["roc_auc"], abs=0.005)
        assert estimate.pr_auc == pytest.approx(exact["pr_auc"], abs=0.01)
    assert not estimates


@parametrize_datasets
def test_approximate_quartiles_are_within_rank_error(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    measures = pd.read_parquet(
        f"{input_dir}/card_customers.parquet", columns=list(MEASURES)
    ).dropna(axis=1, how="all")
    summary = collect_by_key(
        exploration.iqr_outliers_approx(spark, input_dir), "measure"
    )
    assert set(summary) == set(measures)
    for name, row in summary.items():
        assert_within_rank_error(row, measures[name].dropna().to_numpy())


def test_merged_sketches_are_within_rank_error_on_large_input(spark):
    values_df = spark.range(600_000, numPartitions=12).selectExpr(
        "double(id) * id * id AS x"
    )
    summary_df = outliers.summarize_outliers_approx(values_df, ["x"])
    assert_within_rank_error(summary_df.first(), values_df.toArrow()["x"].to_numpy())


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "empty_dir"])
def test_each_meta_model_converges_to_minimum(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    predictions = pd.read_parquet(f"{input_dir}/validation_predictions.parquet")
    valid_predictions = (
        predictions[predictions.held_out]
        .dropna(subset=list(BASE_PROBABILITIES))
        .drop_duplicates()
    )
    fits_by_model = collect_by_key(
        evaluation.stacking_meta_model(spark, input_dir), "model_id"
    )
    for model_id, rows in valid_predictions.groupby("model_id"):
        if rows.attrited.nunique() == 2:
            fit = fits_by_model.pop(model_id)
            x = rows[list(BASE_PROBABILITIES)].to_numpy()
            y = rows.attrited.to_numpy()
            objective = logistic_objective(
                x, y, fit.intercept, [fit.w_forest, fit.w_depthwise, fit.w_leafwise]
            )
            assert (fit.n, fit.objective) == (
                len(rows),
                pytest.approx(objective, rel=1e-10),
            )
            assert objective == pytest.approx(
                minimize_logistic_objective(x, y), rel=1e-6
            )
    assert not fits_by_model
