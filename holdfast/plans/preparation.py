"""Preprocessing jobs that turn raw customer records into model features.

Each category level becomes a one-hot feature, so encoding jobs fail if there are more than ``max_levels`` in total.
"""

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions import behaviour
from holdfast.operators import classes, drift, folds, selection
from holdfast.operators.preparation import (
    MAX_LEVELS,
    Fills,
    Preparation,
    build_feature_table,
    compute_out_of_fold_fill_values,
    encode_one_hot,
)
from holdfast.operators.scaling import ScalingParams
from holdfast.schema import ATTRIBUTES, CATEGORIES, CUSTOMER_ID, LABEL, MEASURES
from holdfast.session import materialize, resolve_output_dir
from holdfast.sources.store import Document, Table
from holdfast.sources.tables import read_customers, read_labelled_customers, read_table


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's label under every labelling rule, showing where invalid flags make the rules disagree."""
    labelled_df = classes.with_all_labels(read_customers(spark, data_dir))
    return labelled_df.select(
        CUSTOMER_ID, "training_label", "mapped_label", "fallback_label", "filled_label"
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class weights that correct for class imbalance in training."""
    return classes.class_weights(read_labelled_customers(spark, data_dir))


def preparation_statistics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_levels: int = MAX_LEVELS,
) -> DataFrame:
    """Fit the fill values and category levels shared by training and scoring, and write them to ``preparation``."""
    output_dir = resolve_output_dir(spark, out_dir, "preparation_statistics")
    params = Preparation.fit(read_customers(spark, data_dir), max_levels=max_levels)
    Document(spark, f"{output_dir}/preparation").replace(params.to_document())
    return params.describe(spark)


def fold_preparation_statistics(
    spark: SparkSession, data_dir: str, num_folds: int = folds.NUM_FOLDS
) -> DataFrame:
    """Compute each fold's fill values from the other folds, so held-out data does not leak into imputation."""
    folds_df = folds.assign_folds(
        read_customers(spark, data_dir), "contiguous", num_folds
    )
    return compute_out_of_fold_fill_values(folds_df, num_folds)


def prepare_training_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_levels: int = MAX_LEVELS,
) -> DataFrame:
    """Add the label, drop leakage columns, impute missing values and one-hot encode categories. Writes ``prepared``."""
    output_dir = resolve_output_dir(spark, out_dir, "prepare_training_table")
    params, imputed_df = _fit_and_impute(spark, data_dir, max_levels)
    Table(spark, f"{output_dir}/prepared").replace(
        build_feature_table(imputed_df, MEASURES, params.encoded_levels)
    )
    return imputed_df.select(
        CUSTOMER_ID, LABEL, *MEASURES, params.active_indicators().alias("indicators")
    )


def prepare_engineered_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_levels: int = MAX_LEVELS,
) -> DataFrame:
    """Write the prepared table plus the four derived features to ``engineered``, and return the derived features."""
    output_dir = resolve_output_dir(spark, out_dir, "prepare_engineered_table")
    params, imputed_df = _fit_and_impute(spark, data_dir, max_levels)
    derived_cols = behaviour.build_feature_columns(behaviour.TRAINING_FEATURES)
    engineered_df = build_feature_table(
        imputed_df.withColumns(derived_cols),
        (*MEASURES, *derived_cols),
        params.encoded_levels,
    )
    return (
        Table(spark, f"{output_dir}/engineered")
        .replace(engineered_df)
        .select(CUSTOMER_ID, LABEL, *derived_cols)
    )


def select_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_levels: int = MAX_LEVELS,
) -> DataFrame:
    """Select features by variance and correlation with churn, write them to ``selected`` and return the report."""
    output_dir = resolve_output_dir(spark, out_dir, "select_features")
    params, imputed_df = _fit_and_impute(spark, data_dir, max_levels)
    report_df = materialize(
        selection.build_feature_report(imputed_df, MEASURES, params.encoded_levels)
    )
    selected_features = selection.get_selected_features(
        report_df, MEASURES, params.encoded_levels
    )
    Table(spark, f"{output_dir}/selected").replace(
        build_feature_table(imputed_df, *selected_features)
    )
    return report_df


def behaviour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all seven behaviour features for each customer from raw values, without imputation."""
    feature_cols = behaviour.build_feature_columns(behaviour.ALL_FEATURES)
    return (
        read_customers(spark, data_dir)
        .withColumns(feature_cols)
        .select(CUSTOMER_ID, *feature_cols)
    )


def standardize_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each measure to mean 0 and standard deviation 1."""
    measures_df = read_customers(spark, data_dir).select(CUSTOMER_ID, *MEASURES)
    return ScalingParams.standard(measures_df, MEASURES).apply(measures_df)


def minmax_scale_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each measure to the range [0, 1]."""
    measures_df = read_customers(spark, data_dir).select(CUSTOMER_ID, *MEASURES)
    return ScalingParams.min_max(measures_df, MEASURES).apply(measures_df)


def clean_feed_unencoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the scoring feed and impute missing values from its own statistics. Categories are not encoded."""
    feed_df = materialize(
        read_table(spark, data_dir, "scoring_feed")
        .select("feed_id", *ATTRIBUTES)
        .distinct()
    )
    return Fills.fit(feed_df).apply(feed_df)


def encode_feed_for_model(
    spark: SparkSession,
    data_dir: str,
    preparation_path: str | None = None,
    fill_from_feed: bool = False,
    max_levels: int = MAX_LEVELS,
) -> DataFrame:
    """Impute and encode the scoring feed with parameters fitted on the snapshot, so it matches the model's features.

    The parameters are refitted unless ``preparation_path`` points to those saved by :func:`preparation_statistics`.
    With ``fill_from_feed``, only the category levels come from the snapshot, so imputed values depend on the batch.
    """
    if preparation_path:
        params = Preparation.from_document(Document(spark, preparation_path).read())
    else:
        params = Preparation.fit(read_customers(spark, data_dir), max_levels=max_levels)
    feed_df = (
        read_table(spark, data_dir, "scoring_feed")
        .select("feed_id", CUSTOMER_ID, *ATTRIBUTES)
        .distinct()
    )
    fill_values = Fills.fit(feed_df) if fill_from_feed else params.fills
    return fill_values.apply(feed_df).select(
        "feed_id",
        CUSTOMER_ID,
        *MEASURES,
        encode_one_hot(params.encoded_levels).alias("indicators"),
        params.unseen_categories().alias("unseen_categories"),
    )


def feed_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed attribute's population stability index against the snapshot. Retrain if any exceeds 0.25."""
    feed_df = (
        read_table(spark, data_dir, "scoring_feed")
        .select("feed_id", *ATTRIBUTES)
        .distinct()
    )
    report_df = drift.compute_population_stability(
        read_customers(spark, data_dir), materialize(feed_df), MEASURES, CATEGORIES
    )
    return report_df.withColumnsRenamed(
        {"baseline_missing": "snapshot_missing", "incoming_missing": "feed_missing"}
    )


def _fit_and_impute(
    spark: SparkSession, data_dir: str, max_levels: int
) -> tuple[Preparation, DataFrame]:
    customers_df = read_labelled_customers(spark, data_dir)
    params = Preparation.fit(customers_df, max_levels=max_levels)
    return params, params.fills.apply(customers_df)
