"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest

from holdfast.operators import curves
from holdfast.plans import evaluation, experiments, exploration, preparation, splits


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(job) -> str:
        job(spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        splits.folds_contiguous,
        splits.folds_stratified,
        splits.split_stratified_holdout,
        preparation.prepare_training_table,
        preparation.standardize_measures,
    ],
)
def test_customers_are_not_shuffled(plan_of, job):
    assert "Exchange" not in plan_of(job)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("job", [evaluation.fold_metrics, experiments.experiment_trend])
def test_running_totals_are_partitioned_by_slice(plan_of, job):
    assert re.search(r"direct_shuffle_partition_id\(_slice", plan_of(job))


@pytest.mark.parametrize(
    "job", [exploration.redundant_measure_pairs, exploration.correlation_matrix]
)
def test_correlations_do_not_explode_customer_rows(plan_of, job):
    assert re.search(
        r"MapInArrow \(\d+\)\W+Project \(\d+\)\W+Scan parquet", plan_of(job)
    )


def test_top_n_avoids_global_sort(plan_of):
    assert "TakeOrderedAndProject" in plan_of(experiments.experiment_top10)


def test_auc_partition_count_scales_with_score_count(spark, monkeypatch):
    monkeypatch.setattr(curves, "SCORES_PER_TASK", 100)
    monkeypatch.setattr(curves, "areas", lambda counts_df, _: counts_df)
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    predictions_df = spark.range(3_000).selectExpr(
        "1 AS model_id", "id % 3 = 0 AS attrited", "id / 3000 AS score"
    )
    partition_sizes = (
        curves.compute_exact_auc(predictions_df, ["model_id"])
        .rdd.glom()
        .map(len)
        .collect()
    )
    assert sum(partition_sizes) == 3_000 and max(partition_sizes) < 150
    assert spark.conf.get("spark.sql.shuffle.partitions") == shuffle_partitions
