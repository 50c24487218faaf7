"""Tests that random folds and holdout sets are exactly sized, evenly distributed and deterministic."""

import math

import numpy as np
import pandas as pd
import pytest

from holdfast.learning.validation import ValidationScheme
from holdfast.operators.folds import assign_folds, assign_holdout
from holdfast.plans import splits
from holdfast.schema import ATTRIBUTES, ATTRITION_FLAG, LABEL
from holdfast.sources.tables import read_labelled_customers
from tests.support import assert_tables_equal


def make_labelled_df(spark, num_retained: int, num_churned: int):
    return spark.range(num_retained + num_churned).selectExpr(
        "id AS clientnum", f"int(id < {num_churned}) AS {LABEL}"
    )


def assert_evenly_distributed(pdf: pd.DataFrame, mask: pd.Series) -> None:
    assert (
        mask.groupby(pd.qcut(pdf.clientnum.rank(), 10), observed=True)
        .mean()
        .between(0.14, 0.26)
        .all()
    )


@pytest.mark.parametrize(
    "job", [splits.split_plain_holdout, splits.split_stratified_holdout]
)
def test_holdout_is_random_20_percent_sample(spark, data_dir, job):
    split = job(spark, data_dir).toPandas()
    assert set(split.data_split) == {"train", "test"}
    assert (split.data_split == "test").sum() == math.ceil(len(split) / 5)
    assert_evenly_distributed(split, split.data_split == "test")


@pytest.mark.parametrize("job", [splits.folds_shuffled, splits.folds_stratified])
def test_folds_are_random_and_first_folds_get_remainder(spark, data_dir, job):
    folds = job(spark, data_dir).toPandas()
    assert list(folds.groupby("fold").size()) == [
        len(part) for part in np.array_split(folds.index, 5)
    ]
    for fold in range(1, 6):
        assert_evenly_distributed(folds, folds.fold == fold)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("retained", "churned"), [(1, 0), (0, 3), (3, 3), (14, 1), (88, 19)]
)
def test_stratification_is_exact_for_any_class_sizes(spark, retained, churned):
    customers_df = make_labelled_df(spark, retained, churned)
    num_rows = retained + churned
    counts = np.zeros((2, 5), int)
    for row in assign_folds(customers_df, "stratified").collect():
        counts[row[LABEL], row.fold - 1] += 1
    assert list(counts.sum(axis=1)) == [retained, churned]
    assert max(*np.ptp(counts, axis=1), np.ptp(counts.sum(axis=0))) <= 1

    holdout_labels = [
        row[LABEL]
        for row in assign_holdout(customers_df, stratified=True)
        .where("held_out")
        .collect()
    ]
    assert len(holdout_labels) == math.ceil(num_rows / 5)
    assert abs(sum(holdout_labels) - len(holdout_labels) * churned / num_rows) < 1


def test_folds_depend_on_seed_but_not_on_partitioning(spark, small_dir):
    customers_df = read_labelled_customers(spark, small_dir).select("clientnum", LABEL)
    folds_df = assign_folds(customers_df, "stratified")
    assert_tables_equal(
        assign_folds(customers_df.repartition(7), "stratified"), folds_df
    )
    assert (
        assign_folds(customers_df, "stratified", seed=1).exceptAll(folds_df).count()
        > customers_df.count() / 2
    )


def test_duplicate_records_share_fold_and_groups_are_balanced(spark, data_dir):
    customers = pd.read_parquet(f"{data_dir}/card_customers.parquet")
    folds = (
        splits.folds_grouped(spark, data_dir)
        .toPandas()
        .merge(customers, on="clientnum", how="outer")
    )
    assert (
        folds.group_id
        == folds.groupby(
            [ATTRITION_FLAG, *ATTRIBUTES], dropna=False
        ).clientnum.transform("min")
    ).all()
    groups = folds[folds.clientnum == folds.group_id]
    assert len(groups) == len(folds.groupby(["group_id", "fold"])) < len(folds)
    counts = pd.crosstab(groups[LABEL], groups.fold).to_numpy()
    assert max(*np.ptp(counts, axis=1), np.ptp(counts.sum(axis=0))) <= 1
    for fold in range(1, 6):
        assert_evenly_distributed(groups, groups.fold == fold)


@pytest.mark.usefixtures("as_if_large")
def test_custom_groups_are_not_split_across_outer_or_inner_folds(spark, odd_dir, out):
    customers_df = read_labelled_customers(spark, odd_dir)
    custom_groups_df = customers_df.where("clientnum > 3").selectExpr(
        "clientnum", "nullif(clientnum % 9, 0) AS group"
    )
    custom_groups_df.write.parquet(f"{out}/own")
    folds_df = splits.folds_grouped(
        spark, odd_dir, out, folds=3, groups_path=f"{out}/own"
    )
    scheme = ValidationScheme.given(spark, f"{out}/folds")
    assignments = (
        scheme.assign(customers_df).join(folds_df, ["clientnum", "fold"]).toPandas()
    )
    has_group = (assignments.clientnum > 3) & (assignments.clientnum % 9 > 0)
    assert (
        len(assignments) == customers_df.count()
        and (assignments.group_id == assignments.clientnum)[~has_group].all()
    )
    assert (
        list(assignments[has_group].groupby(assignments.clientnum % 9).cell.nunique())
        == [1] * 8
    )
    with pytest.raises(ValueError, match="exactly one fold"):
        scheme.assign(make_labelled_df(spark, 500, 0))


def test_inner_folds_split_each_training_set_evenly(spark):
    scheme = ValidationScheme()
    assignments = scheme.assign(make_labelled_df(spark, 403, 77)).toPandas()
    for fold, split in scheme.test_splits().items():
        assert (assignments.cell.isin(split.test) == (assignments.fold == fold)).all()
        assert all(
            inner.train | inner.test == split.train and not inner.train & inner.test
            for inner in split.inner
        )
        assert (
            np.ptp(
                [
                    assignments[assignments.cell.isin(inner.test)][LABEL].sum()
                    for inner in split.inner
                ]
            )
            <= 2
        )


def test_rejects_invalid_options(spark):
    customers_df = make_labelled_df(spark, 5, 5)
    with pytest.raises(ValueError, match="unknown fold method 'random'"):
        assign_folds(customers_df, "random")
    with pytest.raises(ValueError, match="at least 2 folds"):
        assign_folds(customers_df, folds=1)
    with pytest.raises(ValueError, match="test share"):
        assign_holdout(customers_df, stratified=False, test_share=1)
