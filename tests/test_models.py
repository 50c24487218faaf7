"""Tests for base model holdout performance, and for scoring, explanations and recommendations from saved models."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit
from holdfast.learning.model import ChurnModel
from holdfast.learning.settings import ENSEMBLE_MEMBERS
from holdfast.learning.trainer import TrainingConfig, Trainer
from holdfast.sources.store import Table
from holdfast.sources.tables import read_customers, read_labelled_customers, read_table
from tests.support import assert_tables_equal, roc_auc

SMALL_MEMBERS = tuple(
    replace(settings, trees=3, max_depth=3) for settings in ENSEMBLE_MEMBERS
)
STRATEGIES = ("stacking", "voting", "logistic")
WEAK_MEASURES = ("customer_age", "dependent_count", "months_on_book")


@pytest.fixture(scope="module")
def odd_models(spark, odd_dir):
    trainer = Trainer.prepared(read_labelled_customers(spark, odd_dir), derive=True)
    fit_requests = [
        (TrainingConfig(strategy, SMALL_MEMBERS), trainer.scheme.final_split())
        for strategy in STRATEGIES
    ]
    return dict(zip(STRATEGIES, trainer.fit(fit_requests)))


@pytest.fixture(scope="module")
def full_size(request, spark, data_dir):
    """Run the selected jobs that each train one full-size model. They mostly wait, so they run concurrently."""
    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if "full_size" in item.fixturenames
    ]
    with ThreadPoolExecutor(len(selected_jobs)) as pool:
        return {
            job: pool.submit(lambda job: job(spark, data_dir).toPandas(), job)
            for job in selected_jobs
        }


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_save_and_load_preserves_scores_on_edge_cases(
    spark, odd_dir, odd_models, out, strategy
):
    feed_df = read_table(spark, odd_dir, "scoring_feed")
    scored_df = odd_models[strategy].transform(feed_df)
    odd_models[strategy].save(spark, out)
    assert_tables_equal(
        ChurnModel.load(spark, out).transform(feed_df.repartition(3)),
        scored_df,
        tolerance=0,
    )
    assert_tables_equal(scored_df.select(*feed_df.columns), feed_df)
    assert all(0 <= row.probability <= 1 for row in scored_df.collect())


def test_missing_columns_default_to_zero_and_extra_columns_are_ignored(
    spark, odd_dir, odd_models
):
    model = odd_models["logistic"]
    customers_df = read_customers(spark, odd_dir).where("customer_age = 40")
    p_with_age, p_without_age = (
        model.transform(df).orderBy("clientnum").first().probability
        for df in (
            customers_df,
            customers_df.drop("customer_age").withColumn("extra", lit(9)),
        )
    )
    log_odds_diff = np.log(p_with_age / (1 - p_with_age)) - np.log(
        p_without_age / (1 - p_without_age)
    )
    assert log_odds_diff == pytest.approx(
        40 * model.weights[model.features.names.index("customer_age")]
    )
