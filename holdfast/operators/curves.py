"""Areas under the ROC and precision-recall curves.

ROC-AUC is the probability that a churned customer scores higher than a retained one, with ties counted as half.
PR-AUC is average precision: the sum of each threshold's recall gain times its precision, without interpolation.
Spark's built-in evaluator handles one model per job and interpolates, so both metrics are computed here from
cumulative counts over distinct scores.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    floor,
    greatest,
    least,
    lit,
    log,
    posexplode,
    struct,
    try_divide,
    when,
)

from holdfast.functions.values import divide_or_zero, clamp_near_zero
from holdfast.operators.ranking import with_running_totals
from holdfast.operators.skew import broadcast_if_small
from holdfast.schema import BASE_MODELS, BASE_PROBABILITIES
from holdfast.session import configured, materialize, parallelism

# Estimates use equal-width bins in log-odds space, which keeps resolution high near 0 and 1 (at most ~3,600 bins).
BINS_PER_LOG_ODDS = 64
SMALLEST_BINNED = 1e-12
SCORES_PER_TASK = 1_000_000


def areas(class_counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute exact ``roc_auc`` and ``pr_auc``, plus ``n`` and ``churned``, from class counts per distinct score."""
    precision = col("churned_through") / (
        col("churned_through") + col("retained_through")
    )
    pr_auc = _average_precision(precision).alias("pr_auc")
    return (
        _add_cumulative_counts(class_counts, groups)
        .groupBy(*groups)
        .agg(*_sizes(), _roc_auc(), pr_auc)
    )


def compute_exact_auc(predictions: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute :func:`areas` from prediction rows with ``attrited`` and a non-null ``score``."""
    return areas(_count_classes_by_score(predictions, groups), groups)


def find_best_thresholds(predictions: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Find the ``score`` threshold that maximises F2 for each group with churners. Ties go to the highest threshold."""
    true_positives = col("churned_through")
    churned = col("churned_total")
    flagged = true_positives + col("retained_through")
    metrics = struct(
        (5 * true_positives / (4 * churned + flagged)).alias("f2"),
        col("score").alias("threshold"),
        flagged.alias("flagged"),
        (true_positives / flagged).alias("precision_score"),
        (true_positives / churned).alias("recall_score"),
    )
    candidates = _add_cumulative_counts(
        _count_classes_by_score(predictions, groups), groups
    ).filter(churned > 0)
    return (
        candidates.groupBy(*groups)
        .agg(F.max(metrics).alias("best"))
        .select(*groups, "best.*")
    )


def estimate_auc(
    predictions: DataFrame,
    groups: Sequence[str],
    roc_error: float = 0.005,
    pr_error: float = 0.01,
) -> DataFrame:
    """Estimate ROC-AUC and PR-AUC within the given absolute errors, for groups that contain both classes.

    Scores are counted in a bounded number of bins, which loses only the ordering within each bin. The best-case and
    worst-case orderings bound the true areas. Groups whose bounds are too wide fall back to the exact computation.
    """
    score = greatest(least("score", lit(1 - SMALLEST_BINNED)), lit(SMALLEST_BINNED))
    score_bin = floor(log(score / (1 - score)) * BINS_PER_LOG_ODDS)
    window = (
        Window.partitionBy(*groups)
        .orderBy(desc("bin"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    bins = (
        predictions.groupBy(*groups, score_bin.alias("bin"))
        .agg(*_class_count_exprs(), (F.min("score") < F.max("score")).alias("mixed"))
        .withColumns(
            {
                f"{name}_through": F.sum(name).over(window)
                for name in ("churned", "retained")
            }
        )
    )

    churned = col("churned")
    retained = col("retained")
    has_multiple_scores = col("mixed")
    true_positives = col("churned_through")
    false_positives = col("retained_through")
    # Worst case: a churned row is the first positive in its bin and ranks below all of the bin's retained rows.
    # Best case: it is the last positive in its bin and ranks above all of them.
    min_true_positives = when(
        has_multiple_scores, true_positives - churned + 1
    ).otherwise(true_positives)
    min_false_positives = when(
        has_multiple_scores, false_positives - retained
    ).otherwise(false_positives)
    pr_low = _average_precision(
        try_divide(min_true_positives, min_true_positives + false_positives)
    )
    pr_high = _average_precision(
        try_divide(true_positives, true_positives + min_false_positives)
    )
    roc_error_bound = try_divide(
        F.sum(when(has_multiple_scores, churned * (retained / 2)).otherwise(0.0)),
        _count_class_pairs(),
    )
    estimates = materialize(
        bins.groupBy(*groups)
        .agg(
            *_sizes(),
            _roc_auc(),
            ((pr_low + pr_high) / 2).alias("pr_auc"),
            ((roc_error_bound < roc_error) & ((pr_high - pr_low) / 2 < pr_error)).alias(
                "close"
            ),
        )
        .filter(col("roc_auc").isNotNull())
    )

    within_tolerance = estimates.filter("close").drop("close")
    fallback_groups = estimates.filter(~col("close")).select(*groups)
    fallback_count = fallback_groups.count()
    if fallback_count == 0:
        return within_tolerance
    fallback_rows = predictions.join(
        broadcast_if_small(fallback_groups, fallback_count), list(groups), "left_semi"
    )
    return within_tolerance.unionByName(compute_exact_auc(fallback_rows, groups))


def compute_ensemble_gain(
    predictions: DataFrame, model_keys: Sequence[str]
) -> DataFrame:
    """Compute the ROC-AUC of each ensemble and its three base models, and its gain over the best base model."""
    sources = dict(
        zip(("ensemble", *BASE_MODELS), ("probability", *BASE_PROBABILITIES))
    )
    scores = predictions.select(
        *model_keys,
        "attrited",
        posexplode(array(*sources.values())).alias("source", "score"),
    )
    auc_by_source = {
        name: when(col("source") == index, col("roc_auc"))
        for index, name in enumerate(sources)
    }
    per_model = (
        compute_exact_auc(scores, [*model_keys, "source"])
        .filter(col("roc_auc").isNotNull())
        .groupBy(*model_keys, "n")
        .agg(*(F.max(auc).alias(f"auc_{name}") for name, auc in auc_by_source.items()))
    )
    gain = col("auc_ensemble") - greatest(*(f"auc_{name}" for name in BASE_MODELS))
    return per_model.withColumn("gain", clamp_near_zero(gain, 1e-12))


def aggregate_by_score(
    predictions: DataFrame, groups: Sequence[str], count_exprs: Sequence[Column]
) -> DataFrame:
    """Aggregate ``count_exprs`` by group and distinct ``score``, and materialize the result.

    Nearly every score may be distinct, so shuffle partitions scale with the row count to bound per-task memory.
    """
    spark = predictions.sparkSession
    num_tasks = math.ceil(predictions.count() / SCORES_PER_TASK)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(max(num_tasks, parallelism(spark))),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, shuffle_conf if num_tasks > 1 else {}):
        return materialize(predictions.groupBy(*groups, "score").agg(*count_exprs))


def _count_classes_by_score(predictions: DataFrame, groups: Sequence[str]) -> DataFrame:
    return aggregate_by_score(predictions, groups, _class_count_exprs())


def _add_cumulative_counts(class_counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Add the cumulative count of each class at or above each score."""
    with_sort_key = class_counts.withColumn("_behind", -col("score"))
    return with_running_totals(
        with_sort_key, ["_behind"], ["churned", "retained"], groups
    )


def _class_count_exprs() -> list[Column]:
    return [
        count_if("attrited").alias("churned"),
        count_if(~col("attrited")).alias("retained"),
    ]


def _sizes() -> list[Column]:
    return [
        F.sum(col("churned") + col("retained")).alias("n"),
        F.sum("churned").alias("churned"),
    ]


def _count_class_pairs() -> Column:
    """Count churned-retained pairs as a double, since the product overflows 64 bits long before the row counts do."""
    return F.sum("churned").cast("double") * F.sum("retained")


def _roc_auc() -> Column:
    concordant_pairs = col("retained") * (col("churned_through") - col("churned") / 2)
    return try_divide(F.sum(concordant_pairs), _count_class_pairs()).alias("roc_auc")


def _average_precision(precision: Column) -> Column:
    return divide_or_zero(F.sum(col("churned") * precision), F.sum("churned"))
