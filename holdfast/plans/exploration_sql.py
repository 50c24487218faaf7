"""DuckDB SQL equivalents of the jobs in :mod:`holdfast.plans.exploration`."""

from holdfast.plans.common_sql import (
    ATTRIBUTE_LIST,
    MAPPED_LABEL,
    TRAINING_LABEL,
    render_for_each,
    number,
    union_for_each,
)
from holdfast.plans.exploration import COMPARED_MEASURES, SEGMENT_VARIABLES
from holdfast.schema import CATEGORIES, ATTRITION_FLAG, MEASURES, TABLE_SCHEMAS

_MEASURE_VALUES = f"""
    SELECT * FROM ({union_for_each(MEASURES, f'''
        SELECT clientnum, {MAPPED_LABEL} AS attrition_binary, '@' AS measure, {number("@")} AS x
        FROM card_customers''')})
    WHERE x IS NOT NULL"""
_COMPARED_VALUES = f"{_MEASURE_VALUES} AND attrition_binary IS NOT NULL AND measure IN {COMPARED_MEASURES}"


def _iqr_bounds_query(values_sql: str, group_by: str) -> str:
    """Build a query that joins each value to its group's quartiles and IQR bounds and flags outliers."""
    return f"""
    WITH vals AS ({values_sql}),
    boxes AS (
        SELECT {group_by}, count(*) AS n,
               quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
               q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
        FROM vals GROUP BY {group_by})
    SELECT *, x NOT BETWEEN lower_bound AND upper_bound AS outlying FROM vals JOIN boxes USING ({group_by})"""


def _box_plot_query(values_sql: str, group_by: str) -> str:
    return f"""
    SELECT {group_by}, n, q1, median, q3,
           least(min(x) FILTER (NOT outlying), q1) AS whisker_low,
           greatest(max(x) FILTER (NOT outlying), q3) AS whisker_high,
           count(*) FILTER (outlying) AS outliers
    FROM ({_iqr_bounds_query(values_sql, group_by)}) GROUP BY {group_by}, n, q1, median, q3"""


_COLUMN_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {ordinal} AS ordinal, '{"text" if dtype == "string" else "numeric"}' AS kind,
               count(*) AS row_count, count(*) - count({name if dtype == "string" else number(name)}) AS missing_count
        FROM card_customers"""
    for ordinal, (name, dtype) in enumerate(TABLE_SCHEMAS["card_customers"].items(), 1)
)

PROFILE_COLUMNS = f"""
SELECT column_name, ordinal, kind, (count(*) OVER (PARTITION BY kind))::INT AS columns_of_kind, row_count, missing_count
FROM ({_COLUMN_COUNTS})"""

PROFILE_UNKNOWN_VALUES = f"""
SELECT column_name, unknown_count, 100 * unknown_count / n AS missing_percent,
       100 * sum(unknown_count) OVER () / (21 * n) AS total_percent,
       (row_number() OVER (ORDER BY unknown_count DESC, column_name))::INT AS rank
FROM ({union_for_each((ATTRITION_FLAG, *CATEGORIES), '''
    SELECT '@' AS column_name, count(*) FILTER (lower(@) = 'unknown') AS unknown_count, count(*) AS n
    FROM card_customers''')})
WHERE unknown_count > 0"""

PROFILE_DUPLICATE_ROWS = f"""
SELECT clientnum, min(clientnum) OVER copies AS first_clientnum, count(*) OVER copies AS group_size
FROM card_customers
WINDOW copies AS (PARTITION BY attrition_flag, {render_for_each(CATEGORIES, "@")}, {render_for_each(MEASURES, number("@"))})
QUALIFY clientnum > first_clientnum"""

PROFILE_IQR_OUTLIERS = f"""
SELECT *, (row_number() OVER (ORDER BY outlier_percent DESC, measure))::INT AS rank
FROM (
    SELECT measure, n, q1, median, q3, lower_bound, upper_bound,
           count(*) FILTER (outlying) AS outliers, 100 * outliers / n AS outlier_percent,
           min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value
    FROM ({_iqr_bounds_query(_MEASURE_VALUES, "measure")}) GROUP BY measure, n, q1, median, q3, lower_bound, upper_bound)"""

FLAG_OUTLIER_CUSTOMERS = f"""
SELECT clientnum, list(measure ORDER BY measure) AS outlier_measures, count(*)::INT AS outlier_count
FROM ({_iqr_bounds_query(_MEASURE_VALUES, "measure")}) WHERE outlying GROUP BY clientnum"""

FILTER_OUTLIER_CUSTOMERS = f"""
SELECT clientnum, attrition_flag, {ATTRIBUTE_LIST}
FROM card_customers ANTI JOIN ({FLAG_OUTLIER_CUSTOMERS}) USING (clientnum)"""

BOX_STATS_BY_CHURN = _box_plot_query(_COMPARED_VALUES, "measure, attrition_binary")

BOX_STATS_AGE_BY_GENDER = _box_plot_query(
    "SELECT gender, customer_age::DOUBLE AS x FROM card_customers WHERE gender IS NOT NULL AND x IS NOT NULL",
    "gender",
)

_AGES = f"""
    SELECT attrition_flag, customer_age FROM card_customers
    WHERE {MAPPED_LABEL} IS NOT NULL AND customer_age IS NOT NULL"""

AGE_HISTOGRAM_BY_CHURN = f"""
SELECT attrition_flag, customer_age, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY attrition_flag) AS density
FROM ({_AGES}) GROUP BY attrition_flag, customer_age"""

AGE_DENSITY_BY_CHURN = f"""
WITH ages AS ({_AGES}),
grid AS (
    SELECT attrition_flag, unnest(range(200))::INT AS grid_no,
           stddev_samp(customer_age) * pow(count(*), -0.2) AS bandwidth,
           (SELECT min(customer_age)::DOUBLE FROM ages) AS lo, (SELECT max(customer_age)::DOUBLE FROM ages) AS hi
    FROM ages GROUP BY attrition_flag HAVING count(DISTINCT customer_age) > 1),
curves AS (
    SELECT attrition_flag, grid_no, age, bandwidth,
           avg(exp(-pow((age - customer_age) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density
    FROM (SELECT *, lo + grid_no * (hi - lo) / 199 AS age FROM grid) JOIN ages USING (attrition_flag) GROUP BY ALL)
SELECT * REPLACE (if(density < 1e-12, 0, density) AS density) FROM curves"""

CHURN_RATE_BY_SEGMENT = f"""
SELECT variable, level, count(churned) AS customers, avg(churned) AS churn_rate,
       (SELECT avg({MAPPED_LABEL}) FROM card_customers) AS overall_rate,
       (row_number() OVER (PARTITION BY variable ORDER BY avg(churned) DESC NULLS LAST, level))::INT AS rank
FROM ({union_for_each(SEGMENT_VARIABLES, f'''
    SELECT '@' AS variable, @::VARCHAR AS level, {MAPPED_LABEL} AS churned FROM card_customers''')})
WHERE level IS NOT NULL GROUP BY variable, level"""

CHURN_RATE_BY_INCOME = f"""
SELECT income_category, avg({TRAINING_LABEL}) AS churn_rate,
       (SELECT 100 * avg({TRAINING_LABEL}) FROM card_customers) AS overall_percent,
       (row_number() OVER (ORDER BY churn_rate DESC, income_category))::INT AS rank
FROM card_customers WHERE income_category IS NOT NULL GROUP BY income_category"""

# The p-value uses the power series of the incomplete beta function, or of its complement where that converges faster.
CHURN_GROUP_TESTS = f"""
WITH moments AS (
    SELECT measure, attrition_binary, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS std
    FROM ({_COMPARED_VALUES}) GROUP BY ALL),
tests AS (
    SELECT measure, c.n AS churned_n, r.n AS retained_n, c.mean AS churned_mean, r.mean AS retained_mean,
           c.std AS churned_std, r.std AS retained_std, c.mean - r.mean AS difference, c.n + r.n - 2 AS freedom,
           difference / nullif(sqrt(((c.n - 1) * c.std * c.std + (r.n - 1) * r.std * r.std) / freedom), 0) AS d,
           d / sqrt(1 / c.n + 1 / r.n) AS t
    FROM moments c JOIN moments r USING (measure) WHERE c.attrition_binary = 1 AND r.attrition_binary = 0),
terms AS (
    SELECT measure, abs(t) < 3 AS near, if(near, t * t, freedom) / (freedom + t * t) AS x,
           if(near, 0.5, freedom / 2) AS a, if(near, freedom / 2, 0.5) AS b,
           unnest(range(500 + if(abs(t) < 3, 0, (40 * freedom / (t * t))::BIGINT))) AS k
    FROM tests WHERE t <> 0),
tails AS (
    SELECT measure, abs(near::INT - sum(
               exp(lgamma(a + b + k) - lgamma(a + 1 + k) - lgamma(b) + (a + k) * ln(x) + b * ln(1 - x)))) AS tail
    FROM terms GROUP BY measure, near)
SELECT measure, churned_n, retained_n, churned_mean, retained_mean, churned_std, retained_std, difference,
       t AS t_statistic, CASE WHEN t = 0 THEN 1 WHEN tail < 1e-300 THEN 0 ELSE tail END AS p_value,
       coalesce(d, 0) AS cohens_d, coalesce(p_value < 0.05, false) AS significant,
       CASE WHEN p_value < 0.001 THEN '***' WHEN p_value < 0.01 THEN '**' WHEN p_value < 0.05 THEN '*' ELSE ''
       END AS stars,
       (row_number() OVER (ORDER BY p_value NULLS LAST, abs(t) DESC, measure))::INT AS rank
FROM tests LEFT JOIN tails USING (measure)"""

# Placeholder null rows ensure every variable pair appears in the result, even when the table is empty.
CORRELATION_MATRIX = f"""
WITH vals AS (
    {union_for_each(MEASURES, f"SELECT clientnum, '@' AS variable, {number('@')} AS x FROM card_customers")}
    UNION ALL SELECT clientnum, 'attrition_binary', {MAPPED_LABEL} FROM card_customers
    UNION ALL SELECT 0, unnest({[*MEASURES, "attrition_binary"]}), NULL)
SELECT a.variable AS variable_a, b.variable AS variable_b, count(a.x + b.x) AS n,
       {number("corr(a.x, b.x)")} AS correlation
FROM vals a JOIN vals b USING (clientnum) GROUP BY ALL"""

TOP_CHURN_CORRELATIONS = f"""
SELECT (row_number() OVER (ORDER BY abs(correlation) DESC, measure))::INT AS rank, measure, correlation
FROM (SELECT measure, {number("corr(x, attrition_binary)")} AS correlation FROM ({_MEASURE_VALUES}) GROUP BY measure)
WHERE correlation IS NOT NULL QUALIFY rank <= 5"""

REDUNDANT_MEASURE_PAIRS = f"""
SELECT variable_a AS measure_a, variable_b AS measure_b, correlation,
       list_filter({list(MEASURES)}, lambda name: name IN (variable_a, variable_b))[2] AS drop_measure
FROM ({CORRELATION_MATRIX})
WHERE variable_a < variable_b AND variable_a <> 'attrition_binary' AND abs(correlation) > 0.85"""

EDA_FINDINGS = f"""
WITH tests AS ({CHURN_GROUP_TESTS}),
strongest AS (SELECT * FROM tests WHERE t_statistic IS NOT NULL ORDER BY abs(t_statistic) DESC, measure LIMIT 1)
SELECT count(*) AS customers, avg({MAPPED_LABEL}) AS churn_rate,
       100 * ({render_for_each((ATTRITION_FLAG, *CATEGORIES), "count(*) FILTER (lower(@) = 'unknown')", " + ")})
           / nullif(21 * count(*), 0) AS unknown_percent,
       (SELECT count(*) FROM ({PROFILE_DUPLICATE_ROWS})) AS duplicate_rows,
       (SELECT count(*)::INT FROM tests WHERE significant) AS significant_measures,
       (SELECT measure FROM strongest) AS top_measure, (SELECT difference FROM strongest) AS top_difference
FROM card_customers"""
