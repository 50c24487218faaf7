"""Jobs that score logged experiment runs and select the best ones."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import experiments
from holdfast.operators.experiments import FEATURE_FLAGS
from holdfast.session import run_concurrently, materialize, resolve_output_dir
from holdfast.sources.store import CsvReport
from holdfast.sources.tables import read_table

RUN_SCORE_COLUMNS = ("run_id", "ensemble_strategy", "n_trials", "f2", "meta_score")


def experiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the F2 score and composite score of every logged run."""
    return _read_scored_runs(spark, data_dir).select(*RUN_SCORE_COLUMNS)


def experiment_top10(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top ``count`` runs. Rank 1 identifies the best ensemble strategy and search budget."""
    scored_df = _read_scored_runs(spark, data_dir).drop("device")
    return experiments.best_runs(scored_df, count).select("rank", *scored_df.columns)


def experiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the composite score by search budget, as one series per ensemble strategy."""
    return experiments.compute_score_trend(_read_scored_runs(spark, data_dir))


def experiment_selection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the best run per ensemble strategy, and write ``scored_runs`` and ``best_runs`` as CSV."""
    output_dir = resolve_output_dir(spark, out_dir, "experiment_selection")
    scored_df = _read_scored_runs(spark, data_dir)
    best_runs_df = materialize(
        experiments.get_best_runs(
            scored_df.drop(*FEATURE_FLAGS), ["ensemble_strategy"]
        ).drop("runs")
    )
    run_concurrently(
        spark,
        [
            lambda: CsvReport(spark, f"{output_dir}/scored_runs").replace(scored_df),
            lambda: CsvReport(spark, f"{output_dir}/best_runs").replace(
                best_runs_df.orderBy("ensemble_strategy")
            ),
        ],
    )
    return best_runs_df


def ablation_selection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the best run with and without feature selection and engineering, and write ``ablation_runs`` as CSV."""
    output_dir = resolve_output_dir(spark, out_dir, "ablation_selection")
    ablation_runs_df = _read_scored_runs(spark, data_dir).dropna(subset=FEATURE_FLAGS)
    CsvReport(spark, f"{output_dir}/ablation_runs").replace(ablation_runs_df)
    return experiments.get_best_runs_by_flags(
        ablation_runs_df.select(*FEATURE_FLAGS, *RUN_SCORE_COLUMNS)
    )


def _read_scored_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.score_runs(read_table(spark, data_dir, "experiment_runs"))
