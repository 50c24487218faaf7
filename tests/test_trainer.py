"""Tests for how the trainer partitions large tables and splits large forests into sub-forests."""

import time
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import array, expr

from holdfast.learning import settings
from holdfast.learning.features import FeatureSet
from holdfast.learning.members import BaseLearner
from holdfast.learning.model import ChurnModel
from holdfast.learning.trainer import TrainingConfig, Trainer
from holdfast.learning.validation import ValidationScheme
from holdfast.schema import LABEL
from holdfast.session import materialize
from tests.support import assert_tables_equal

FEATURES = FeatureSet(["total_trans_ct", "customer_age", "dependent_count"])
SMALL_FOREST = replace(settings.FOREST, trees=7, max_depth=2)


def customers(spark, num_rows: int):
    """Generate synthetic customers who churn when their transaction count is low, regardless of age."""
    exprs = [
        "id % 100 AS total_trans_ct",
        "id % 47 AS customer_age",
        f"int(id % 100 < 30) AS {LABEL}",
    ]
    return spark.range(num_rows).selectExpr(
        "id AS clientnum", "id % 3 AS dependent_count", *exprs
    )


def test_partition_size_is_capped_at_low_parallelism(spark, monkeypatch):
    monkeypatch.setattr("holdfast.learning.trainer.parallelism", lambda _: 1)
    df = Trainer(customers(spark, 300_000), FEATURES, ValidationScheme("none")).rows
    sizes = [
        size
        for _, size in df.selectExpr("spark_partition_id() AS part")
        .groupBy("part")
        .count()
        .collect()
    ]
    assert sum(sizes) == 300_000 and max(sizes) <= 250_000


@pytest.mark.parametrize("rows", [1_000_000, 10**9])
@pytest.mark.parametrize("forest", [settings.FOREST, settings.IMPORTANCE_FOREST])
def test_large_forest_splits_into_small_subforests_preserving_tree_count(forest, rows):
    subforests = forest.parts(rows)
    assert sum(sub.trees for sub in subforests) == forest.trees and all(
        2 <= sub.trees <= 25 for sub in subforests
    )
    assert len({sub.seed for sub in subforests}) == len(subforests)
    assert forest.parts(10_000) == [forest]


def test_trees_are_weighted_equally_across_subforests(spark, monkeypatch, out):
    monkeypatch.setattr(settings, "MAX_GROWING_NODES", 1)
    df = customers(spark, 200)
    model = Trainer(df, FEATURES, ValidationScheme("none")).fit_on_everyone(
        TrainingConfig.single(SMALL_FOREST)
    )
    subforests = model.members[0].models
    scored_df = model.transform(df)
    assert [len(sub.trees) for sub in subforests] == [3, 2, 2]
    for row in scored_df.collect()[::25]:
        votes = [
            sub.predictRaw(Vectors.dense([row[name] for name in FEATURES.names]))[1]
            for sub in subforests
        ]
        assert row.probability == pytest.approx(np.sum(votes) / 7)
    model.save(spark, out)
    assert_tables_equal(
        ChurnModel.load(spark, out).transform(df), scored_df, tolerance=0
    )


def test_fits_on_large_table_limit_concurrency_and_partition_count(spark, monkeypatch):
    monkeypatch.setattr("holdfast.learning.trainer.parallelism", lambda _: 4)
    monkeypatch.setattr("holdfast.learning.trainer.MIN_PARTITION_ROWS", 10)
    monkeypatch.setattr("holdfast.learning.trainer.MAX_PARTITION_ROWS", 100)
    active_fits, fit_calls = [], []

    def fake_fit(params, train_df, *_):
        active_fits.append(params)
        time.sleep(0.1)
        fit_calls.append(
            (len(active_fits), train_df.rdd.getNumPartitions(), train_df.count())
        )
        active_fits.pop()
        return BaseLearner(params, 0.5)

    monkeypatch.setattr(BaseLearner, "fit", fake_fit)
    trainer = Trainer(customers(spark, 200), FEATURES)
    trainer.fit(
        [
            (TrainingConfig("voting"), split)
            for split in trainer.scheme.test_splits().values()
        ]
    )
    assert max(fit_calls)[0] <= 4
    assert [call[1:] for call in fit_calls] == [(2, 160)] * 15


def test_aggregated_subforest_importances_match_full_forest(spark, monkeypatch):
    monkeypatch.setattr(settings, "MAX_GROWING_NODES", 1)
    trainer = Trainer(customers(spark, 200), FEATURES, ValidationScheme("none"))
    (learner,) = trainer.fit_on_everyone(TrainingConfig.single(SMALL_FOREST)).members
    tree_importances = [
        tree.featureImportances.toArray()
        for sub in learner.models
        for tree in sub.trees
    ]
    actual = trainer.importances(SMALL_FOREST, trainer.scheme.final_split().train)
    assert actual == pytest.approx(
        np.sum(tree_importances, axis=0) / np.sum(tree_importances)
    )


@pytest.mark.parametrize("model", [SMALL_FOREST, replace(settings.DEPTHWISE, trees=3)])
def test_trees_train_on_sparse_vectors_and_match_dense_predictions(
    spark, monkeypatch, model
):
    features = FeatureSet(
        ["customer_age", "dependent_count"],
        {"card_category": list(map(str, range(1, 20)))},
    )
    df = customers(spark, 400).withColumn(
        "card_category", expr("string(total_trans_ct div 5)")
    )
    df = df.withColumn("customer_age", expr("nullif(customer_age, 3)"))
    original_fit = BaseLearner.fit
    stored_value_counts = []

    def spy_fit(params, train_df, features_col, class_counts):
        stored_value_counts.extend(
            len(row[0].values) for row in train_df.select(features_col).collect()
        )
        return original_fit(params, train_df, features_col, class_counts)

    monkeypatch.setattr(BaseLearner, "fit", spy_fit)
    trainer = Trainer(df, features, ValidationScheme("none"))
    sparse_model = trainer.fit_on_everyone(TrainingConfig.single(model))
    assert len(stored_value_counts) == 400 and max(stored_value_counts) == 3
    dense = original_fit(
        model, trainer.rows, array_to_vector(features.for_trees()), [280, 120]
    )
    assert_tables_equal(
        sparse_model.transform(df),
        ChurnModel("single", features, [dense]).transform(df),
        tolerance=0,
    )


def test_default_forest_does_not_checkpoint(spark):
    df = materialize(customers(spark, 2000))
    sc = spark.sparkContext
    label_col = expr("double(hash(clientnum) > 0)").alias("label")
    train_df = df.select(
        array_to_vector(array(*FEATURES.names)).alias("features"), label_col
    )

    def count_fit_jobs(classifier) -> int:
        sc.setLocalProperty("spark.jobGroup.id", classifier.uid)
        try:
            assert {tree.depth for tree in classifier.fit(train_df).trees} == {
                settings.FOREST.max_depth
            }
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return len(sc.statusTracker().getJobIdsForGroup(classifier.uid))

    forest = replace(settings.FOREST, trees=2)
    assert count_fit_jobs(forest.classifier(2000)) == count_fit_jobs(
        forest.classifier(2000).setCheckpointInterval(-1)
    )
