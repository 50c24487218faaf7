"""Jobs that split customers into train/test sets and cross-validation folds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from holdfast.operators.folds import (
    NUM_FOLDS,
    SEED,
    TEST_FRACTION,
    assign_folds,
    assign_grouped_folds,
    assign_holdout,
)
from holdfast.operators.profiling import find_duplicate_records
from holdfast.schema import (
    ATTRIBUTES,
    CUSTOMER_ID,
    ATTRITION_FLAG,
    LABEL,
    require_columns,
)
from holdfast.session import resolve_output_dir
from holdfast.sources.store import Table, read_published
from holdfast.sources.tables import read_customers, read_labelled_customers


def split_stratified_holdout(
    spark: SparkSession,
    data_dir: str,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Split customers into train and test sets, stratified by the churn label."""
    split_df = assign_holdout(
        _read_ids_and_labels(spark, data_dir),
        stratified=True,
        test_share=test_share,
        seed=seed,
    )
    return split_df.select(CUSTOMER_ID, LABEL, _data_split_column())


def split_plain_holdout(
    spark: SparkSession,
    data_dir: str,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Split customers randomly into train and test sets, without stratification."""
    split_df = assign_holdout(
        _read_ids(spark, data_dir), stratified=False, test_share=test_share, seed=seed
    )
    return split_df.select(CUSTOMER_ID, _data_split_column())


def folds_contiguous(
    spark: SparkSession, data_dir: str, folds: int = NUM_FOLDS
) -> DataFrame:
    """Assign contiguous folds in customer ID order."""
    return assign_folds(_read_ids(spark, data_dir), "contiguous", folds)


def folds_shuffled(
    spark: SparkSession, data_dir: str, folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Assign customers randomly to folds of equal size."""
    return assign_folds(_read_ids(spark, data_dir), "shuffled", folds, seed)


def folds_stratified(
    spark: SparkSession,
    data_dir: str,
    folds: int = NUM_FOLDS,
    seed: int = SEED,
    method: str = "stratified",
) -> DataFrame:
    """Assign folds using ``method`` (random stratified folds by default) and return them with the labels."""
    return assign_folds(_read_ids_and_labels(spark, data_dir), method, folds, seed)


def folds_stratified_ordered(
    spark: SparkSession, data_dir: str, folds: int = NUM_FOLDS
) -> DataFrame:
    """Assign stratified folds without shuffling."""
    return assign_folds(
        _read_ids_and_labels(spark, data_dir), "stratified_ordered", folds
    )


def folds_grouped(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folds: int = NUM_FOLDS,
    seed: int = SEED,
    groups_path: str | None = None,
) -> DataFrame:
    """Assign random folds, keeping duplicate records in the same fold to prevent train/test leakage.

    If ``groups_path`` points to a ``clientnum, group`` table (e.g. households), those groups are used instead of
    duplicates. Writes ``folds``, which hyperparameter searches and training runs accept as their ``folds_path``.
    """
    output_dir = resolve_output_dir(spark, out_dir, "folds_grouped")
    if groups_path:
        custom_groups_df = read_published(spark, groups_path)
        require_columns(custom_groups_df, [CUSTOMER_ID, "group"], groups_path)
        groups_df = custom_groups_df.groupBy(CUSTOMER_ID).agg(
            F.min("group").alias("group")
        )
        group_key = col("group")
    else:
        groups_df = find_duplicate_records(
            read_customers(spark, data_dir), CUSTOMER_ID, [ATTRITION_FLAG, *ATTRIBUTES]
        )
        group_key = coalesce(f"first_{CUSTOMER_ID}", CUSTOMER_ID)
    grouped_df = (
        _read_ids_and_labels(spark, data_dir)
        .join(groups_df, CUSTOMER_ID, "left")
        .withColumn("group", group_key)
    )
    folds_df = assign_grouped_folds(grouped_df, "group", folds, seed)
    return Table(spark, f"{output_dir}/folds").replace(
        folds_df.select(CUSTOMER_ID, LABEL, "group_id", "fold")
    )


def _read_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_customers(spark, data_dir).select(CUSTOMER_ID)


def _read_ids_and_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_labelled_customers(spark, data_dir).select(CUSTOMER_ID, LABEL)


def _data_split_column() -> Column:
    return when(col("held_out"), "test").otherwise("train").alias("data_split")
