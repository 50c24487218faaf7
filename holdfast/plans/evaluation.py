"""Jobs that evaluate models from their logged validation predictions.

Predictions that were logged more than once are deduplicated.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from holdfast.functions import voting
from holdfast.functions.risk import predicted_class
from holdfast.functions.values import all_non_missing
from holdfast.learning.grouped_logistic import fit_per_group
from holdfast.operators import curves, metrics
from holdfast.operators.ranking import with_rank_by_score
from holdfast.schema import BASE_MODELS, BASE_PROBABILITIES, CUSTOMER_ID
from holdfast.session import materialize
from holdfast.sources.tables import read_table

MODEL_KEYS = ["model_id"]
MODEL_FOLD_KEYS = ["model_id", "fold"]
PREDICTION_KEYS = ["model_id", "fold", CUSTOMER_ID]


def fold_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fold's churn rate with its model's overall rate, to check that the folds were stratified."""
    return metrics.compute_fold_balance(
        _read_predictions(spark, data_dir, ["attrited"]), MODEL_KEYS
    )


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix counts and six evaluation metrics per model and fold."""
    return metrics.evaluate(
        _read_predictions(spark, data_dir, ["attrited", "predicted", "probability"]),
        MODEL_FOLD_KEYS,
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1, with their averages, per model and fold."""
    return metrics.classification_report(
        _read_predictions(spark, data_dir, ["attrited", "predicted"]), MODEL_FOLD_KEYS
    )


def split_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's training and held-out accuracy. A large gap indicates overfitting."""
    predictions_df = _read_predictions(
        spark, data_dir, ["held_out", "attrited", "predicted"], held_out_only=False
    )
    return metrics.compute_accuracy_by_split(predictions_df, MODEL_KEYS)


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and standard deviation of each metric across a model's folds, along with its best fold."""
    return metrics.summarise_folds(fold_metrics(spark, data_dir), MODEL_KEYS)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all models by composite score rounded to nine decimals, breaking ties in favour of the older model."""
    scored_df = materialize(
        metrics.mean_over_folds(fold_metrics(spark, data_dir), MODEL_KEYS)
    )
    ranked_df = with_rank_by_score(scored_df, F.round("meta_score", 9), "model_id")
    return ranked_df.select(
        "model_id",
        "recall_score",
        "precision_score",
        "roc_auc",
        "pr_auc",
        "f2",
        "meta_score",
        "rank",
    )


def model_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC-AUC to within 0.005 and PR-AUC to within 0.01, without sorting its predictions."""
    predictions_df = _read_predictions(
        spark, data_dir, ["attrited"], scores=["probability"]
    )
    return curves.estimate_auc(
        predictions_df.withColumnRenamed("probability", "score"), MODEL_KEYS
    )


def decision_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the decision threshold that maximizes each model's held-out F2."""
    predictions_df = _read_predictions(
        spark, data_dir, ["attrited"], scores=["probability"]
    )
    thresholds_df = curves.find_best_thresholds(
        predictions_df.withColumnRenamed("probability", "score"), MODEL_KEYS
    )
    return thresholds_df.select(
        *MODEL_KEYS, "threshold", "flagged", "precision_score", "recall_score", "f2"
    )


def ensemble_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ensemble's ROC-AUC gain over its best base model."""
    predictions_df = _read_predictions(
        spark, data_dir, ["attrited"], scores=["probability", *BASE_PROBABILITIES]
    )
    return curves.compute_ensemble_gain(predictions_df, MODEL_KEYS)


def soft_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the base models' logged probabilities by weighted average."""
    vote_probability = voting.soft_vote()
    predictions_df = _read_predictions(
        spark, data_dir, scores=BASE_PROBABILITIES, held_out_only=False
    )
    return predictions_df.select(
        *PREDICTION_KEYS,
        vote_probability.alias("vote_probability"),
        predicted_class(vote_probability).alias("vote_class"),
    )


def hard_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the base models' predicted classes by weighted majority vote."""
    return _read_predictions(
        spark, data_dir, scores=BASE_PROBABILITIES, held_out_only=False
    ).select(
        *PREDICTION_KEYS,
        voting.churn_votes().alias("churn_votes"),
        predicted_class(voting.hard_vote()).alias("vote_class"),
    )


def stacking_meta_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced logistic regression on the base model probabilities of each ensemble."""
    predictions_df = _read_predictions(
        spark, data_dir, ["attrited"], scores=BASE_PROBABILITIES
    )
    meta_models_df = fit_per_group(
        predictions_df, MODEL_KEYS, BASE_PROBABILITIES, col("attrited")
    )
    weight_cols = (
        col("weights")[i].alias(f"w_{name}") for i, name in enumerate(BASE_MODELS)
    )
    return meta_models_df.select(
        *MODEL_KEYS, "n", "intercept", *weight_cols, "objective"
    )


def _read_predictions(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = (),
    scores: Sequence[str] = (),
    held_out_only: bool = True,
) -> DataFrame:
    """Read deduplicated predictions that have no missing ``scores``. Unused columns are pruned before the shuffle."""
    predictions_df = read_table(spark, data_dir, "validation_predictions")
    if held_out_only:
        predictions_df = predictions_df.filter("held_out")
    if scores:
        predictions_df = predictions_df.filter(all_non_missing(scores))
    return predictions_df.select(*PREDICTION_KEYS, *columns, *scores).distinct()
