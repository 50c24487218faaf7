"""DuckDB SQL equivalents of the jobs in :mod:`holdfast.plans.ingest`."""

from holdfast.plans.common_sql import render_for_each, to_utc
from holdfast.schema import ATTRIBUTES, TABLE_SCHEMAS

_COLUMN_TYPES = TABLE_SCHEMAS["card_customers"]
_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",][^,]*|),'


def _cast_field(field: str, dtype: str) -> str:
    if dtype == "string":
        return field
    pattern = "[+-]?[0-9]+" + (
        "([.][0-9]+)?([eE][+-]?[0-9]+)?" if dtype == "double" else ""
    )
    cast_expr = f"try_cast({field} AS {dtype})"
    return f"CASE WHEN regexp_full_match({field}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


_TYPED_COLUMNS = ", ".join(
    f"{_cast_field(f'fields[{i}]', dtype)} AS {name}"
    for i, (name, dtype) in enumerate(_COLUMN_TYPES.items(), 1)
)
_HAS_PARSE_ERROR = " OR ".join(
    f"(fields[{i}] IS NOT NULL AND {name} IS NULL)"
    for i, name in enumerate(_COLUMN_TYPES, 1)
)

LOAD_CUSTOMER_EXPORT = f"""
WITH lines AS (
    SELECT file_id, line_no, regexp_full_match(raw_line || ',', '(?:{_FIELD_PATTERN}){{23}}') AS complete,
           [nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(raw_line || ',', '{_FIELD_PATTERN}', 1)] AS fields
    FROM customer_export_lines WHERE line_no <> 1 AND raw_line <> ''),
judged AS (
    SELECT *, CASE WHEN NOT complete THEN 'field_count' WHEN {_HAS_PARSE_ERROR} THEN 'bad_number'
                   WHEN clientnum IS NULL THEN 'no_id' END AS reject_reason
    FROM (SELECT *, {_TYPED_COLUMNS} FROM lines))
SELECT file_id, line_no, reject_reason, {render_for_each(_COLUMN_TYPES, "if(reject_reason IS NULL, @, NULL) AS @")} FROM judged"""

SNAPSHOT_FROM_EVENTS = f"""
SELECT clientnum, attrition_flag, card_category,
       count(*) FILTER (purchase) AS total_trans_ct, sum(cents)::BIGINT AS total_trans_cents,
       count(*) FILTER (purchase AND quarter(moment) = 4)
           / nullif(count(*) FILTER (purchase AND quarter(moment) = 1), 0) AS total_ct_chng_q4_q1,
       sum(if(quarter(moment) = 4, cents, 0))
           / nullif(sum(if(quarter(moment) = 1, cents, 0)), 0) AS total_amt_chng_q4_q1,
       (12 - count(DISTINCT month(moment)) FILTER (purchase))::INT AS months_inactive_12_mon,
       count(*) FILTER (NOT purchase) AS contacts_count_12_mon, max(moment) FILTER (purchase) AS last_purchase
FROM (
    SELECT DISTINCT event_id, clientnum, {to_utc("event_time")} AS moment, event_type = 'purchase' AS purchase,
           if(purchase, coalesce(amount_cents, 0), 0) AS cents
    FROM account_events WHERE event_type IN ('purchase', 'contact') AND year(moment) = 2025)
JOIN card_customers USING (clientnum) GROUP BY ALL"""

MERGE_FEED_INTO_CUSTOMERS = f"""
SELECT clientnum,
       CASE WHEN feed_id IS NULL THEN 'kept' WHEN c.clientnum IS NULL THEN 'inserted' ELSE 'updated'
       END AS merge_action,
       feed_id, attrition_flag, {render_for_each(ATTRIBUTES, "if(feed_id IS NULL, c.@, f.@) AS @")}
FROM card_customers c FULL JOIN (
    SELECT * FROM scoring_feed WHERE clientnum IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY clientnum ORDER BY as_of DESC, feed_id DESC) = 1) f USING (clientnum)"""
