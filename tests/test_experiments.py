"""Tests for the CSV inputs and outputs of the experiment jobs. The logged runs are synthetic."""

from pathlib import Path

import pandas as pd
import pytest

from holdfast.plans import experiments
from holdfast.schema import MissingColumnsError
from holdfast.sources.store import CsvReport

EXPERIMENT_LOG_CSV = """ensemble_strategy,n_trials,feature_selection,feature_engineering,roc_auc,pr_auc,recall,precision
voting,30.0,0,1,1.0,0.5,1.0,0.5
stacking,60.0,,,0.5,0.5,0,0
stacking,90.0,1,1,1.0,1.0,0.5,1.0
,,,,1.0,1.0,1.0,1.0
"""


def read_report(spark, path: str) -> pd.DataFrame:
    (report_dir,) = CsvReport(spark, path).current_folders()
    return pd.concat(map(pd.read_csv, sorted(Path(report_dir).glob("*.csv"))))


def test_scores_csv_log_and_overwrites_reports_on_rerun(spark, tmp_path, out):
    (tmp_path / "experiment_runs.csv").write_text(EXPERIMENT_LOG_CSV)
    for _ in range(2):
        experiments.experiment_selection(spark, str(tmp_path), out)
    scored_runs = read_report(spark, f"{out}/scored_runs")
    best_runs = read_report(spark, f"{out}/best_runs")
    assert list(scored_runs.f2) == pytest.approx([5 / 6, 0, 5 / 9, 1])
    assert list(scored_runs.meta_score) == pytest.approx(
        [5 / 12 + 0.35, 0.25, 5 / 18 + 0.5, 1]
    )
    assert list(zip(best_runs.ensemble_strategy, best_runs.n_trials)) == [
        ("stacking", 90),
        ("voting", 30),
    ]


def test_only_ablation_runs_are_written(spark, tmp_path, out):
    (tmp_path / "experiment_runs.csv").write_text(EXPERIMENT_LOG_CSV)
    assert (
        experiments.ablation_selection(spark, str(tmp_path), out)
        .where("is_best")
        .first()
        .n_trials
        == 90
    )
    assert list(read_report(spark, f"{out}/ablation_runs").n_trials) == [30, 90]


@pytest.mark.parametrize(
    "job",
    [
        experiments.experiment_selection,
        experiments.ablation_selection,
        experiments.experiment_trend,
    ],
)
def test_error_lists_missing_metric_columns(spark, tmp_path, job):
    (tmp_path / "experiment_runs.csv").write_text(
        "ensemble_strategy,n_trials,roc_auc,recall\nvoting,30,1,1\n"
    )
    with pytest.raises(MissingColumnsError, match="pr_auc, precision_score"):
        job(spark, str(tmp_path))
