"""DuckDB reference queries for :mod:`holdfast.plans.experiments`."""

from holdfast.plans.common_sql import COMPOSITE_SCORES, render_for_each, number

_METRICS = ("accuracy", "roc_auc", "pr_auc", "f1", "recall_score", "precision_score")
_RUNS = f"""
    SELECT *, {COMPOSITE_SCORES}
    FROM (SELECT * REPLACE ({render_for_each(_METRICS, number("@") + " AS @")}) FROM experiment_runs)"""
_SCORED_RUNS = f"{_RUNS} WHERE meta_score IS NOT NULL"

EXPERIMENT_SCORES = (
    f"SELECT run_id, ensemble_strategy, n_trials, f2, meta_score FROM ({_RUNS})"
)

EXPERIMENT_TOP10 = f"""
SELECT (row_number() OVER (ORDER BY meta_score DESC, run_id))::INT AS rank, * EXCLUDE (device)
FROM ({_SCORED_RUNS}) QUALIFY rank <= 10"""

EXPERIMENT_TREND = f"""
SELECT run_id, ensemble_strategy, upper(ensemble_strategy[:1]) || lower(ensemble_strategy[2:]) AS series_label,
       row_number() OVER (PARTITION BY ensemble_strategy ORDER BY n_trials, run_id) AS point_no, n_trials, meta_score
FROM ({_SCORED_RUNS}) WHERE ensemble_strategy IS NOT NULL AND n_trials IS NOT NULL"""

EXPERIMENT_SELECTION = f"""
SELECT ensemble_strategy, run_id, n_trials, {render_for_each(_METRICS, "@")}, device, f2, meta_score
FROM ({_SCORED_RUNS}) WHERE ensemble_strategy IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ensemble_strategy ORDER BY meta_score DESC, run_id) = 1"""

ABLATION_SELECTION = f"""
SELECT feature_selection, feature_engineering, count(*) OVER switches AS runs,
       run_id, ensemble_strategy, n_trials, f2, meta_score,
       row_number() OVER (ORDER BY meta_score DESC, run_id) = 1 AS is_best
FROM ({_SCORED_RUNS}) WHERE feature_selection IS NOT NULL AND feature_engineering IS NOT NULL
WINDOW switches AS (PARTITION BY feature_selection, feature_engineering)
QUALIFY row_number() OVER (switches ORDER BY meta_score DESC, run_id) = 1"""
