"""DuckDB SQL equivalents of the jobs in :mod:`holdfast.plans.preparation`."""

from holdfast.plans.common_sql import (
    ATTRIBUTE_LIST,
    MAPPED_LABEL,
    TRAINING_LABEL,
    render_for_each,
    impute_attributes,
    safe_log,
    mode_subquery,
    number,
    non_null_list,
    union_for_each,
)
from holdfast.schema import CATEGORIES, MEASURES

_IMPUTED_CUSTOMERS = f"""
    SELECT clientnum, {TRAINING_LABEL} AS attrition_binary, {impute_attributes("card_customers")} FROM card_customers"""
_MEASURE_VALUES = f"SELECT clientnum, {render_for_each(MEASURES, number('@') + ' AS @')} FROM card_customers"
_LEVEL_LISTS = render_for_each(
    CATEGORIES,
    "(SELECT coalesce(list(DISTINCT @ ORDER BY @), []) FROM card_customers WHERE @ IS NOT NULL) AS @_levels",
)
_TRAINING_FEATURES = """
       total_trans_ct / nullif(total_ct_chng_q4_q1 + 1, 0) AS trans_change_ratio,
       months_inactive_12_mon * avg_utilization_ratio AS inactivity_score,
       0.4 * total_trans_amt + 0.4 * total_trans_ct - 0.2 * months_inactive_12_mon AS engagement_score"""
_UTILIZATION_LEVEL = """
       CASE WHEN coalesce(avg_utilization_ratio, 0) BETWEEN 0 AND 0.3 THEN 0
            WHEN avg_utilization_ratio BETWEEN 0.3 AND 0.6 THEN 1
            WHEN avg_utilization_ratio BETWEEN 0.6 AND 1 THEN 2 END AS utilization_risk_level"""

CHURN_LABELS = f"""
WITH mapped AS (SELECT *, {MAPPED_LABEL} AS mapped_label FROM card_customers)
SELECT clientnum, {TRAINING_LABEL} AS training_label, mapped_label,
       if(attrition_flag = 'Existing Customer', 0, 1) AS fallback_label,
       coalesce(mapped_label, {mode_subquery("mapped_label", "mapped")}) AS filled_label
FROM mapped"""

CLASS_WEIGHTS = f"""
SELECT attrition_binary, customers, sum(customers) OVER () / (count(*) OVER () * customers) AS balanced_weight,
       if(attrition_binary = 0, 1, (sum(customers) OVER () - customers) / customers) AS boosting_weight
FROM (SELECT {TRAINING_LABEL} AS attrition_binary, count(*) AS customers FROM card_customers GROUP BY ALL)"""

PREPARATION_STATISTICS = f"""
{union_for_each(MEASURES, f'''
    SELECT '@' AS attribute, avg(x) AS fill_number, NULL AS fill_text, count(*) - count(x) AS replaced,
           NULL AS base_level, NULL AS encoded_levels
    FROM (SELECT nullif({number("@")}, 0) AS x FROM card_customers)''')}
UNION ALL
{union_for_each(CATEGORIES, f'''
    SELECT '@', NULL, {mode_subquery("@", "card_customers")}, count(*) - count(@),
           min(@), coalesce(list(DISTINCT @ ORDER BY @) FILTER (@ IS NOT NULL), [])[2:]
    FROM card_customers''')}"""

# Here and in SELECT_FEATURES, placeholder null rows keep the attributes in the result even when the table is empty.
FOLD_PREPARATION_STATISTICS = f"""
WITH placed AS (
    SELECT *, unnest([1, 2, 3, 4, 5]) AS fold
    FROM (SELECT *, ntile(5) OVER (ORDER BY clientnum) AS own FROM card_customers UNION ALL BY NAME SELECT 0 AS own))
{union_for_each(MEASURES, f'''
    SELECT fold, '@' AS attribute, avg(x) AS fill_number, NULL AS fill_text, count(x) AS values_used
    FROM (SELECT fold, if(own <> fold, nullif({number("@")}, 0), NULL) AS x FROM placed) GROUP BY fold''')}
UNION ALL
{union_for_each(CATEGORIES, '''
    SELECT fold, '@', NULL, first(x ORDER BY times DESC, x), sum(times)::BIGINT
    FROM (SELECT fold, x, count(x) AS times FROM (SELECT fold, if(own <> fold, @, NULL) AS x FROM placed) GROUP BY ALL)
    GROUP BY fold''')}"""

PREPARE_TRAINING_TABLE = f"""
SELECT clientnum, attrition_binary, {render_for_each(MEASURES, "@")},
       list_sort({non_null_list(render_for_each(CATEGORIES, "if(@ > @_levels[1], '@_' || @, NULL)"))}) AS indicators
FROM (SELECT *, {_LEVEL_LISTS} FROM ({_IMPUTED_CUSTOMERS}))"""

PREPARE_ENGINEERED_TABLE = f"""
SELECT clientnum, attrition_binary, {_TRAINING_FEATURES}, {_UTILIZATION_LEVEL} FROM ({_IMPUTED_CUSTOMERS})"""

SELECT_FEATURES = f"""
WITH filled AS (SELECT *, {_LEVEL_LISTS} FROM ({_IMPUTED_CUSTOMERS})),
vals AS (
    {union_for_each(MEASURES, "SELECT '@' AS feature, @ AS x, attrition_binary FROM filled")}
    UNION ALL SELECT unnest({list(MEASURES)}), NULL, NULL
    UNION ALL
    {union_for_each(CATEGORIES, '''
        SELECT '@_' || level, (@ = level)::DOUBLE, attrition_binary
        FROM (SELECT @, attrition_binary, unnest(@_levels[2:]) AS level FROM filled)''')})
SELECT feature, var_samp(x) AS variance, {number("corr(x, attrition_binary)")} AS correlation,
       coalesce(variance <= 0.0001, false) AS low_variance, coalesce(abs(correlation) < 0.01, false) AS low_correlation,
       NOT (low_variance OR low_correlation) AS kept
FROM vals GROUP BY feature"""

BEHAVIOUR_FEATURES = f"""
SELECT clientnum, {_TRAINING_FEATURES},
       {safe_log("1 + total_trans_amt * total_trans_ct")} AS activity_index,
       {safe_log("1 + total_trans_amt / nullif(total_trans_ct + 1, 0)")} AS avg_transaction_amount,
       0.4 * avg_utilization_ratio + 0.6 * {safe_log("1 + total_revolving_bal")} AS risk_score, {_UTILIZATION_LEVEL}
FROM ({_MEASURE_VALUES})"""

STANDARDIZE_MEASURES = f"""
SELECT clientnum, {render_for_each(MEASURES, "coalesce((@ - avg(@) OVER ()) / nullif(stddev_pop(@) OVER (), 0), 0 * @) AS @")}
FROM ({_MEASURE_VALUES})"""

MINMAX_SCALE_MEASURES = f"""
SELECT clientnum,
       {render_for_each(MEASURES, "coalesce((@ - min(@) OVER ()) / nullif(max(@) OVER () - min(@) OVER (), 0), 0 * @) AS @")}
FROM ({_MEASURE_VALUES})"""

CLEAN_FEED_UNENCODED = f"""
WITH records AS (SELECT DISTINCT * FROM scoring_feed) SELECT feed_id, {impute_attributes("records")} FROM records"""

ENCODE_FEED_FOR_MODEL = f"""
SELECT feed_id, clientnum, {render_for_each(MEASURES, "@")},
       flatten([{render_for_each(CATEGORIES, "[(level IS NOT DISTINCT FROM @)::INT FOR level IN @_levels[2:]]")}]) AS indicators,
       {non_null_list(render_for_each(CATEGORIES, "if(NOT list_contains(@_levels, @), '@', NULL)"))} AS unseen_categories
FROM (
    SELECT feed_id, clientnum, {impute_attributes("card_customers")}, {_LEVEL_LISTS}
    FROM (SELECT DISTINCT * FROM scoring_feed))"""

_SNAPSHOT_AND_FEED = f"""
    SELECT true AS in_snapshot, {ATTRIBUTE_LIST} FROM card_customers
    UNION ALL SELECT false, {ATTRIBUTE_LIST} FROM (SELECT DISTINCT * FROM scoring_feed)"""

FEED_DRIFT_REPORT = f"""
WITH records AS ({_SNAPSHOT_AND_FEED}),
numbers AS ({union_for_each(MEASURES, f"SELECT '@' AS attribute, in_snapshot, {number('@')} AS value FROM records")}),
texts AS ({union_for_each(CATEGORIES, "SELECT '@' AS attribute, in_snapshot, @ AS level FROM records")}),
edges AS (
    SELECT attribute, [sorted[ceil(k * len(sorted) / 10)::BIGINT] FOR k IN range(1, 10)] AS edges
    FROM (SELECT attribute, list(value ORDER BY value) FILTER (in_snapshot AND value IS NOT NULL) AS sorted
          FROM numbers GROUP BY ALL)),
bins AS (
    SELECT attribute, in_snapshot,
           if(value IS NULL, 'missing', coalesce(len([e FOR e IN edges IF e < value]), 0)::VARCHAR) AS bin
    FROM numbers JOIN edges USING (attribute)
    UNION ALL
    SELECT attribute, in_snapshot,
           CASE WHEN level IS NULL THEN 'missing'
                WHEN bool_or(in_snapshot) OVER (PARTITION BY attribute, level) THEN '=' || level ELSE 'unseen' END
    FROM texts),
shares AS (
    SELECT attribute, bin, count(*) FILTER (NOT in_snapshot) AS feed_rows,
           count(*) FILTER (in_snapshot) / (SELECT count(*) FROM card_customers) AS s,
           count(*) FILTER (NOT in_snapshot) / (SELECT count(*) FROM records WHERE NOT in_snapshot) AS f
    FROM bins WHERE EXISTS (FROM card_customers) AND EXISTS (FROM scoring_feed) GROUP BY attribute, bin)
SELECT attribute,
       sum((greatest(f, 1e-4) - greatest(s, 1e-4)) * ln(greatest(f, 1e-4) / greatest(s, 1e-4))) AS stability_index,
       sum(if(bin = 'missing', s, 0)) AS snapshot_missing, sum(if(bin = 'missing', f, 0)) AS feed_missing,
       sum(if(bin = 'unseen', feed_rows, 0))::BIGINT AS unseen_rows
FROM shares GROUP BY attribute"""
