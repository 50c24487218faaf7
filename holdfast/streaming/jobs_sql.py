"""DuckDB reference queries for the output of :mod:`holdfast.streaming.jobs` once all input is processed."""

from holdfast.plans.common_sql import FEEDBACK, to_utc
from holdfast.plans.messaging_sql import STATUS_COUNTS

STREAM_CUSTOMER_STATE = f"""
SELECT clientnum, count(*) OVER (PARTITION BY clientnum) AS versions, feed_id, {to_utc("as_of")} AS as_of,
       {FEEDBACK} AS feedback
FROM (SELECT DISTINCT * FROM scoring_feed WHERE clientnum IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY clientnum ORDER BY as_of DESC, feed_id DESC) = 1"""

STREAM_MESSAGE_DEDUP = f"""
SELECT campaign_id, customer_id, message_id, {to_utc("sent_time")} AS sent_time, status, message,
       count(*) OVER pair AS attempts
FROM (SELECT DISTINCT * FROM message_log)
WINDOW pair AS (PARTITION BY campaign_id, customer_id) QUALIFY message_id = min(message_id) OVER pair"""

STREAM_MESSAGE_KPIS = f"""
SELECT campaign_id, {to_utc("sent_time")}::DATE AS sent_day, {STATUS_COUNTS}
FROM (SELECT DISTINCT * FROM message_log WHERE sent_time IS NOT NULL) GROUP BY ALL"""

STREAM_MONTHLY_ACTIVITY = f"""
SELECT clientnum, date_trunc('month', {to_utc("event_time")})::DATE AS month_start,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       coalesce(sum(amount_cents) FILTER (event_type = 'purchase'), 0)::BIGINT AS purchase_cents,
       count(*) FILTER (event_type = 'contact') AS contacts
FROM (SELECT DISTINCT * FROM account_events)
WHERE clientnum IS NOT NULL AND event_time IS NOT NULL AND event_type IN ('purchase', 'contact') GROUP BY ALL"""
