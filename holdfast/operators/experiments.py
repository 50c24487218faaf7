"""Score and rank the runs in the tuning experiment log. Ties are broken in favour of the earliest run."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    lit,
    lower,
    max_by,
    struct,
    substr,
    substring,
    upper,
)

from holdfast.functions.values import number
from holdfast.operators.metrics import METRICS, with_composite_scores
from holdfast.operators.ranking import top, with_position
from holdfast.schema import require_columns

SCORE_INPUTS = ("precision_score", "recall_score", "roc_auc", "pr_auc")
FEATURE_FLAGS = ("feature_selection", "feature_engineering")


def score_runs(runs_df: DataFrame) -> DataFrame:
    """Add ``f2`` and ``meta_score`` to the experiment log, converting NaN metrics to null."""
    require_columns(runs_df, SCORE_INPUTS, "the experiment log")
    metric_cols = {
        name: number(name) for name in METRICS.values() if name in runs_df.columns
    }
    return with_composite_scores(runs_df.withColumns(metric_cols))


def best_runs(scored_df: DataFrame, count: int) -> DataFrame:
    return top(
        scored_df.dropna(subset="meta_score"), count, desc("meta_score"), "run_id"
    )


def get_best_runs(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the best run for each non-null combination of ``keys``, with the number of scored runs in ``runs``."""
    require_columns(scored_df, [*keys, "run_id", "meta_score"], "the experiment log")
    run_struct = struct(*(name for name in scored_df.columns if name not in keys))
    return (
        scored_df.dropna(subset=[*keys, "meta_score"])
        .groupBy(*keys)
        .agg(
            F.count("*").alias("runs"),
            max_by(run_struct, _run_ranking_key()).alias("best"),
        )
        .select(*keys, "runs", "best.*")
    )


def get_best_runs_by_flags(scored_df: DataFrame) -> DataFrame:
    """Return the best run for each combination of feature flags; ``is_best`` marks the best one overall."""
    best_run_id = (
        scored_df.dropna(subset=[*FEATURE_FLAGS, "meta_score"])
        .agg(max_by("run_id", _run_ranking_key()))
        .scalar()
    )
    return get_best_runs(scored_df, FEATURE_FLAGS).withColumn(
        "is_best", col("run_id") == best_run_id
    )


def compute_score_trend(scored_df: DataFrame) -> DataFrame:
    """Return one series per ensemble strategy, with a capitalised label and runs numbered in ``n_trials`` order."""
    required_cols = ["run_id", "ensemble_strategy", "n_trials", "meta_score"]
    require_columns(scored_df, required_cols, "the experiment log")
    strategy = col("ensemble_strategy")
    label = concat(upper(substring(strategy, 1, 1)), lower(substr(strategy, lit(2))))
    points_df = with_position(
        scored_df.select(*required_cols).dropna(),
        ["n_trials", "run_id"],
        within=["ensemble_strategy"],
    )
    point_no = (col("position") + 1).alias("point_no")
    return points_df.select(
        "run_id",
        strategy,
        label.alias("series_label"),
        point_no,
        "n_trials",
        "meta_score",
    )


def _run_ranking_key() -> Column:
    return struct("meta_score", -col("run_id"))
