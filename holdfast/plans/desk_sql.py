"""DuckDB reference queries for :mod:`holdfast.plans.desk`."""

from holdfast.plans.common_sql import (
    ATTRIBUTE_LIST,
    FEEDBACK,
    MAPPED_LABEL,
    number,
    non_null_list,
)

_SCORES = "SELECT clientnum, churn_probability FROM churn_scores WHERE NOT isnan(churn_probability)"
_TIER = "CASE WHEN churn_probability >= 0.7 THEN 'high' WHEN churn_probability >= 0.5 THEN 'mid' ELSE 'low' END"
_TIERED_SCORES = f"SELECT *, unnest(['all', {_TIER}]) AS tier FROM ({_SCORES})"

MEMBER_DIRECTORY = f"""
SELECT row_number() OVER (ORDER BY clientnum) AS member_id, clientnum, (member_id - 1) // 2000 + 1 AS page,
       {ATTRIBUTE_LIST}
FROM card_customers"""

CUSTOMER_PAGE = f"""
SELECT member_id, clientnum, page, max(page) OVER () AS total_pages, {ATTRIBUTE_LIST},
       churn_probability, coalesce(churn_probability >= 0.6, false) AS at_risk
FROM ({MEMBER_DIRECTORY}) LEFT JOIN ({_SCORES}) USING (clientnum)
QUALIFY page = least(3, total_pages)"""

CUSTOMER_LOOKUP = f"""
SELECT row_number() OVER (ORDER BY clientnum) - 1 AS row_position, clientnum, attrition_flag, {ATTRIBUTE_LIST}
FROM card_customers QUALIFY row_position IN (0, (count(*) OVER () - 1) // 2, count(*) OVER () - 1)"""

GRADE_CUSTOMERS = f"""
SELECT clientnum,
       CASE WHEN p >= 0.8 THEN '위험' WHEN p >= 0.6 THEN '주의' WHEN p >= 0.4 THEN '안전' ELSE '일반' END AS grade,
       grade IN ('위험', '주의') AS at_risk
FROM (SELECT clientnum, {number("churn_probability")} AS p FROM churn_scores)"""

GRADE_CHURN_RATES = f"""
SELECT grade, count(*) AS customers, sum(label)::BIGINT AS churned, avg(label) AS churn_rate,
       avg(churn_probability) AS mean_probability, churned / nullif(sum(churned) OVER (), 0) AS share_of_churned
FROM (SELECT clientnum, {MAPPED_LABEL} AS label FROM card_customers WHERE label IS NOT NULL)
JOIN ({_SCORES}) USING (clientnum) JOIN ({GRADE_CUSTOMERS}) USING (clientnum)
GROUP BY grade"""

RISK_TIER_SUMMARY = f"""
SELECT tier, count(clientnum) AS customers, count(*) FILTER (churn_probability >= 0.6) AS at_risk_customers
FROM (SELECT unnest(['all', 'high', 'mid', 'low']) AS tier) LEFT JOIN ({_TIERED_SCORES}) USING (tier) GROUP BY tier"""

AT_RISK_CUSTOMERS = f"""
SELECT clientnum, {_TIER} AS tier, churn_probability, credit_limit, total_trans_amt, total_trans_ct
FROM ({_SCORES}) LEFT JOIN card_customers USING (clientnum) WHERE churn_probability >= 0.6"""

TOP_AT_RISK_CUSTOMERS = f"""
SELECT tier, (row_number() OVER (PARTITION BY tier ORDER BY churn_probability DESC, clientnum))::INT AS rank,
       clientnum, churn_probability, credit_limit, total_trans_amt, total_trans_ct
FROM ({_TIERED_SCORES}) LEFT JOIN card_customers USING (clientnum) WHERE churn_probability >= 0.6 QUALIFY rank <= 10"""

DASHBOARD_KPIS = f"""
SELECT count(*) AS total_customers, count(churn_probability) AS scored_customers,
       count(*) FILTER (churn_probability >= 0.6) AS at_risk_customers,
       count(*) FILTER (churn_probability >= 0.7) AS high_risk_customers,
       (SELECT count(DISTINCT message_id) FROM message_log) AS messages_logged
FROM card_customers LEFT JOIN ({_SCORES}) USING (clientnum)"""

CUSTOMER_VALUE_SEGMENTS = f"""
SELECT clientnum, coalesce(segments[1], 'standard') AS segment, segments,
       total_trans_amt, credit_limit, avg_utilization_ratio
FROM (
    SELECT *, {non_null_list(f'''
        CASE WHEN {number("avg_utilization_ratio")} > 0.6 THEN 'risky' END,
        CASE WHEN total_trans_amt > quantile_cont(total_trans_amt::DOUBLE, 0.75) OVER ()
              AND {number("credit_limit")} >= median({number("credit_limit")}) OVER () THEN 'high_value' END,
        CASE WHEN total_trans_amt < quantile_cont(total_trans_amt::DOUBLE, 0.25) OVER () THEN 'low_activity' END''')}
        AS segments
    FROM card_customers)"""

CUSTOMER_FEEDBACK = f"""
SELECT clientnum, least(greatest(0.15 + 0.7 * churn_probability, 0.01), 0.99) AS probability,
       CASE WHEN probability > 0.7 THEN 'high' WHEN probability > 0.4 THEN 'mid' ELSE 'low' END AS band,
       {FEEDBACK} AS feedback,
       CASE band WHEN 'high' THEN ['vip_adviser', 'tailored_benefit', 'callback', 'reengagement']
                 WHEN 'mid' THEN ['reminder', 'coupons', 'usage_tips']
                 ELSE ['loyalty_program', 'service_suggestions', 'long_term_benefits'] END AS actions
FROM card_customers JOIN ({_SCORES}) USING (clientnum)"""

WHATIF_VALIDATION = f"""
SELECT request_id, len(bad_inputs) = 0 AS is_valid, bad_inputs,
       CASE WHEN is_valid THEN ln(1 + total_trans_amt::DOUBLE * total_trans_ct) END AS activity_index,
       CASE WHEN is_valid THEN ln(1 + total_trans_amt / (total_trans_ct + 1)) END AS avg_transaction_amount,
       CASE WHEN is_valid THEN 0.4 * avg_utilization_ratio + 0.6 * ln(1 + total_revolving_bal) END AS risk_score,
       CASE WHEN is_valid THEN months_inactive_12_mon * avg_utilization_ratio END AS inactivity_score
FROM (
    SELECT DISTINCT *, {non_null_list(f'''
        if(customer_age BETWEEN 18 AND 100, NULL, 'customer_age'),
        if(total_trans_amt BETWEEN 0 AND 100000, NULL, 'total_trans_amt'),
        if(total_trans_ct BETWEEN 0 AND 200, NULL, 'total_trans_ct'),
        if({number("avg_utilization_ratio")} BETWEEN 0 AND 1, NULL, 'avg_utilization_ratio'),
        if(total_revolving_bal BETWEEN 0 AND 100000, NULL, 'total_revolving_bal'),
        if(months_inactive_12_mon BETWEEN 0 AND 12, NULL, 'months_inactive_12_mon'),
        if(contacts_count_12_mon BETWEEN 0 AND 20, NULL, 'contacts_count_12_mon'),
        if({number("total_ct_chng_q4_q1")} BETWEEN 0 AND 3, NULL, 'total_ct_chng_q4_q1')''')} AS bad_inputs
    FROM whatif_requests)"""
