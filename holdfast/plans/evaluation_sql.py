"""DuckDB reference queries for the exact results of :mod:`holdfast.plans.evaluation`."""

from holdfast.plans.common_sql import COMPOSITE_SCORES, render_for_each, union_for_each
from holdfast.schema import BASE_MODELS

_ALL_PREDICTIONS = "SELECT DISTINCT * FROM validation_predictions"
_HELD_OUT_PREDICTIONS = f"{_ALL_PREDICTIONS} WHERE held_out"
_HAS_BASE_PROBABILITIES = "NOT isnan(p_forest + p_depthwise + p_leafwise)"


def _threshold_counts_query(source_query: str, group_cols: str) -> str:
    """Build a query for the class counts at each distinct probability, and the cumulative counts at or above it."""
    return f"""
    SELECT *, sum(pos) OVER downward AS hits, sum(neg) OVER downward AS misses
    FROM (
        SELECT {group_cols}, probability, count(*) FILTER (attrited) AS pos, count(*) FILTER (NOT attrited) AS neg
        FROM ({source_query}) WHERE NOT isnan(probability) GROUP BY ALL)
    WINDOW downward AS (PARTITION BY {group_cols} ORDER BY probability DESC)"""


def _auc_query(source_query: str, group_cols: str) -> str:
    return f"""
    SELECT {group_cols}, sum(pos + neg)::BIGINT AS n, sum(pos)::BIGINT AS churned,
           sum(neg * (hits - pos / 2)) / nullif(sum(pos) * sum(neg), 0) AS roc_auc,
           coalesce(sum(pos * hits / (hits + misses)) / nullif(sum(pos), 0), 0) AS pr_auc
    FROM ({_threshold_counts_query(source_query, group_cols)}) GROUP BY ALL"""


# The exact values that ``model_auc_approx`` estimates.
EXACT_MODEL_AUC = f"SELECT * FROM ({_auc_query(_HELD_OUT_PREDICTIONS, 'model_id')}) WHERE roc_auc IS NOT NULL"

FOLD_BALANCE = f"""
SELECT *, churned / customers AS churn_rate, sum(churned) OVER model / sum(customers) OVER model AS model_churn_rate
FROM (
    SELECT model_id, fold, count(*) AS customers, count(*) FILTER (attrited) AS churned
    FROM ({_HELD_OUT_PREDICTIONS}) GROUP BY ALL)
WINDOW model AS (PARTITION BY model_id)"""

FOLD_METRICS = f"""
SELECT model_id, fold, tp, fp, fn, tn, (tp + tn) / (tp + fp + fn + tn) AS accuracy,
       if(n IS NULL, 0, roc_auc) AS roc_auc, coalesce(pr_auc, 0) AS pr_auc,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
       tp / greatest(tp + fn, 1) AS recall_score, tp / greatest(tp + fp, 1) AS precision_score
FROM (
    SELECT model_id, fold,
           count(*) FILTER (attrited AND predicted) AS tp, count(*) FILTER (NOT attrited AND predicted) AS fp,
           count(*) FILTER (attrited AND NOT predicted) AS fn, count(*) FILTER (NOT attrited AND NOT predicted) AS tn
    FROM ({_HELD_OUT_PREDICTIONS}) GROUP BY ALL)
LEFT JOIN ({_auc_query(_HELD_OUT_PREDICTIONS, "model_id, fold")}) USING (model_id, fold)"""

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT model_id, fold, class::INT::VARCHAR AS entry,
           count(*) FILTER (attrited = class AND predicted = class) AS correct,
           count(*) FILTER (predicted = class) AS claimed, count(*) FILTER (attrited = class) AS support,
           correct / greatest(claimed, 1) AS precision_score, correct / greatest(support, 1) AS recall_score,
           2 * correct / (claimed + support) AS f1, avg((attrited = predicted)::INT) AS accuracy
    FROM (SELECT *, unnest([false, true]) AS class FROM ({_HELD_OUT_PREDICTIONS}))
    GROUP BY model_id, fold, class HAVING claimed + support > 0)
SELECT model_id, fold, entry, precision_score, recall_score, f1, support, accuracy FROM classes
UNION ALL
SELECT model_id, fold, 'macro avg', avg(precision_score), avg(recall_score), avg(f1), sum(support)::BIGINT, accuracy
FROM classes GROUP BY ALL
UNION ALL
SELECT model_id, fold, 'weighted avg',
       {render_for_each(("precision_score", "recall_score", "f1"), "sum(@ * support) / sum(support)")},
       sum(support)::BIGINT, accuracy
FROM classes GROUP BY ALL"""

SPLIT_ACCURACY = f"""
SELECT model_id, count(*) FILTER (NOT held_out) AS train_rows, count(*) FILTER (held_out) AS test_rows,
       avg((predicted = attrited)::INT) FILTER (NOT held_out) AS train_accuracy,
       avg((predicted = attrited)::INT) FILTER (held_out) AS test_accuracy
FROM ({_ALL_PREDICTIONS}) GROUP BY model_id"""

CV_SUMMARY = f"""
SELECT model_id, metric, count(x)::INT AS folds, avg(x) AS mean_value,
       if(stddev_pop(x) < 1e-12, 0, stddev_pop(x)) AS std_value, first(fold ORDER BY f1 DESC, fold) AS best_fold
FROM (
    SELECT *, unnest(['accuracy', 'roc_auc', 'pr_auc', 'f1', 'recall', 'precision']) AS metric,
           unnest([accuracy, roc_auc, pr_auc, f1, recall_score, precision_score]) AS x
    FROM ({FOLD_METRICS}))
GROUP BY model_id, metric"""

MODEL_LEADERBOARD = f"""
SELECT *, {COMPOSITE_SCORES},
       (row_number() OVER (ORDER BY round(meta_score, 9) DESC NULLS LAST, model_id))::INT AS rank
FROM (
    SELECT model_id, {render_for_each(("recall_score", "precision_score", "roc_auc", "pr_auc"), "avg(@) AS @")}
    FROM ({FOLD_METRICS}) GROUP BY model_id)"""

DECISION_THRESHOLDS = f"""
SELECT model_id, probability AS threshold, (hits + misses)::BIGINT AS flagged,
       hits / (hits + misses) AS precision_score, hits / churned AS recall_score,
       5 * hits / (4 * churned + hits + misses) AS f2
FROM (SELECT *, sum(pos) OVER (PARTITION BY model_id) AS churned FROM ({_threshold_counts_query(_HELD_OUT_PREDICTIONS, "model_id")}))
WHERE churned > 0 QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY f2 DESC, threshold DESC) = 1"""

_MEMBER_SCORES = f"""
    WITH complete AS ({_HELD_OUT_PREDICTIONS} AND NOT isnan(probability) AND {_HAS_BASE_PROBABILITIES})
    SELECT model_id, attrited, 'ensemble' AS source, probability FROM complete
    UNION ALL {union_for_each(BASE_MODELS, "SELECT model_id, attrited, '@', p_@ FROM complete")}"""

ENSEMBLE_GAIN = f"""
SELECT * REPLACE (if(abs(gain) < 1e-12, 0, gain) AS gain)
FROM (
    SELECT model_id, n, {render_for_each(("ensemble", *BASE_MODELS), "max(roc_auc) FILTER (source = '@') AS auc_@")},
           auc_ensemble - greatest(auc_forest, auc_depthwise, auc_leafwise) AS gain
    FROM ({_auc_query(_MEMBER_SCORES, "model_id, source")}) WHERE roc_auc IS NOT NULL GROUP BY model_id, n)"""

SOFT_VOTE = f"""
SELECT model_id, fold, clientnum, (p_forest + 2 * p_depthwise + 2 * p_leafwise) / 5 AS vote_probability,
       (vote_probability > 0.5)::INT AS vote_class
FROM ({_ALL_PREDICTIONS} WHERE {_HAS_BASE_PROBABILITIES})"""

HARD_VOTE = f"""
SELECT model_id, fold, clientnum,
       (p_forest > 0.5)::INT + 2 * (p_depthwise > 0.5)::INT + 2 * (p_leafwise > 0.5)::INT AS churn_votes,
       (churn_votes > 5 - churn_votes)::INT AS vote_class
FROM ({_ALL_PREDICTIONS} WHERE {_HAS_BASE_PROBABILITIES})"""
