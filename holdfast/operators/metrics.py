"""Compute classification metrics for any number of models and folds at once.

Inputs have one row per prediction, with boolean ``attrited`` (the true label) and ``predicted`` columns, and a
``probability``. ``group_cols`` names the columns that identify an evaluation, such as model and fold.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    stddev_pop,
    struct,
    when,
)

from holdfast.functions.quality import f2_score, meta_score
from holdfast.functions.values import number, divide_or_zero, clamp_near_zero
from holdfast.operators.columns import explode_named_rows
from holdfast.operators.curves import areas, aggregate_by_score

# Maps the report name of each of the six quality metrics to its column name.
METRICS = {
    "accuracy": "accuracy",
    "roc_auc": "roc_auc",
    "pr_auc": "pr_auc",
    "f1": "f1",
    "recall": "recall_score",
    "precision": "precision_score",
}
SCORE_COLUMNS = (*METRICS.values(), "f2", "meta_score")
CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")


def confusion_count_exprs() -> list[Column]:
    actual = col("attrited")
    predicted = col("predicted")
    conditions = (
        actual & predicted,
        ~actual & predicted,
        actual & ~predicted,
        ~actual & ~predicted,
    )
    return [
        count_if(condition).alias(name)
        for name, condition in zip(CONFUSION_COLUMNS, conditions)
    ]


def evaluate(predictions_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute confusion counts and the six metrics per group. Both AUCs are 0 for a model without probabilities."""
    tp, fp, fn, tn = map(col, CONFUSION_COLUMNS)
    score_counts_df = aggregate_by_score(
        predictions_df.withColumn("score", number("probability")),
        group_cols,
        confusion_count_exprs(),
    )
    scored_df = score_counts_df.filter(col("score").isNotNull()).withColumns(
        {"churned": tp + fn, "retained": fp + tn}
    )
    auc_df = areas(
        scored_df.select(*group_cols, "score", "churned", "retained"), group_cols
    )

    def auc_or_zero(name: str) -> Column:
        return when(col("n").isNull(), 0.0).otherwise(col(name)).alias(name)

    confusion_df = score_counts_df.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in CONFUSION_COLUMNS)
    )
    return confusion_df.join(auc_df, list(group_cols), "left").select(
        *group_cols,
        *CONFUSION_COLUMNS,
        _accuracy(),
        auc_or_zero("roc_auc"),
        auc_or_zero("pr_auc"),
        *(
            _class_metric_exprs(tp, fp, fn)[name].alias(name)
            for name in ("f1", "recall_score", "precision_score")
        ),
    )


def classification_report(
    predictions_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute precision, recall and F1 for each actual or predicted class, plus macro and weighted averages."""
    tp, fp, fn, tn = map(col, CONFUSION_COLUMNS)
    total = tp + fp + fn + tn
    churned_metrics = _class_metric_exprs(tp, fp, fn)
    retained_metrics = _class_metric_exprs(tn, fn, fp)
    has_churned, has_retained = tn < total, tp < total
    # An absent class has metrics of 0, so it contributes nothing to the sums.
    num_classes = has_churned.cast("int") + has_retained.cast("int")
    macro_avg = {
        name: (churned_metrics[name] + retained_metrics[name]) / num_classes
        for name in churned_metrics
    }
    weighted_avg = {
        name: (churned_metrics[name] * (tp + fn) + retained_metrics[name] * (tn + fp))
        / total
        for name in churned_metrics
    }
    report_rows = {
        "0": retained_metrics | {"support": tn + fp, "occurs": has_retained},
        "1": churned_metrics | {"support": tp + fn, "occurs": has_churned},
        "macro avg": macro_avg | {"support": total, "occurs": lit(True)},
        "weighted avg": weighted_avg | {"support": total, "occurs": lit(True)},
    }
    confusion_df = predictions_df.groupBy(*group_cols).agg(*confusion_count_exprs())
    return (
        confusion_df.select(
            *group_cols, explode_named_rows("entry", report_rows), _accuracy()
        )
        .filter("occurs")
        .drop("occurs")
    )


def best_fold() -> Column:
    """Aggregate fold metrics to the fold with the highest F1, breaking ties by the lowest fold number."""
    return max_by("fold", struct("f1", -col("fold"))).alias("best_fold")


def summarise_folds(fold_metrics_df: DataFrame, model_cols: Sequence[str]) -> DataFrame:
    """Compute the mean and population standard deviation across folds for each model and metric."""
    metric_stats = (
        struct(
            lit(metric).alias("metric"),
            count(column).cast("int").alias("folds"),
            avg(column).alias("mean_value"),
            clamp_near_zero(stddev_pop(column), 1e-12).alias("std_value"),
        )
        for metric, column in METRICS.items()
    )
    summary_df = fold_metrics_df.groupBy(*model_cols).agg(
        array(*metric_stats).alias("figures"), best_fold()
    )
    return summary_df.select(*model_cols, inline("figures"), "best_fold")


def mean_over_folds(fold_metrics_df: DataFrame, model_cols: Sequence[str]) -> DataFrame:
    """Average the six metrics across folds for each model, then compute composite scores from the means."""
    return with_composite_scores(
        fold_metrics_df.groupBy(*model_cols).agg(
            *(avg(c).alias(c) for c in METRICS.values())
        )
    )


def with_composite_scores(df: DataFrame) -> DataFrame:
    """Add ``f2`` and ``meta_score``; each is null if one of its inputs is missing."""
    with_f2_df = df.withColumn(
        "f2", f2_score(number("precision_score"), number("recall_score"))
    )
    return with_f2_df.withColumn(
        "meta_score", meta_score(col("f2"), number("pr_auc"), number("roc_auc"))
    )


def compute_accuracy_by_split(
    predictions_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the row count and accuracy of the train and test (``held_out``) splits."""
    is_correct = (col("predicted") == col("attrited")).cast("int")
    splits = {"train": ~col("held_out"), "test": col("held_out")}
    return predictions_df.groupBy(*group_cols).agg(
        *(
            count_if(in_split).alias(f"{split}_rows")
            for split, in_split in splits.items()
        ),
        *(
            avg(when(in_split, is_correct)).alias(f"{split}_accuracy")
            for split, in_split in splits.items()
        ),
    )


def compute_fold_balance(
    predictions_df: DataFrame, model_cols: Sequence[str]
) -> DataFrame:
    """Compute each fold's churn rate alongside the overall rate across the model's folds."""
    model_window = Window.partitionBy(*model_cols)
    fold_counts_df = predictions_df.groupBy(*model_cols, "fold").agg(
        count("*").alias("customers"), count_if("attrited").alias("churned")
    )
    return fold_counts_df.withColumns(
        {
            "churn_rate": col("churned") / col("customers"),
            "model_churn_rate": F.sum("churned").over(model_window)
            / F.sum("customers").over(model_window),
        }
    )


def _accuracy() -> Column:
    tp, fp, fn, tn = map(col, CONFUSION_COLUMNS)
    return ((tp + tn) / (tp + fp + fn + tn)).alias("accuracy")


def _class_metric_exprs(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision_score": divide_or_zero(tp, tp + fp),
        "recall_score": divide_or_zero(tp, tp + fn),
        "f1": divide_or_zero(2 * tp, 2 * tp + fp + fn),
    }
