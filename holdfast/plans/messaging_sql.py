"""DuckDB SQL equivalents of the jobs in :mod:`holdfast.plans.messaging`."""

from holdfast.plans.common_sql import number, to_utc

STATUS_COUNTS = """
       count(*) AS total_messages, count(*) FILTER (status = '발송 완료') AS sent_messages,
       count(*) FILTER (status = '예약됨') AS scheduled_messages"""

_REQUESTS = """
    SELECT *, coalesce(custom_text, body) AS text, greatest(coalesce(customer_count, 10), 1) AS wanted
    FROM campaign_requests LEFT JOIN message_templates USING (template_id)"""
_AT_RISK_IN_TIER = """
    churn_probability >= 0.6 AND NOT isnan(churn_probability)
    AND CASE tier WHEN 'high' THEN churn_probability >= 0.7 WHEN 'mid' THEN churn_probability < 0.7
                  WHEN 'low' THEN false ELSE true END"""

CAMPAIGN_PREVIEW = f"""
SELECT campaign_id, tier_customers, least(tier_customers, wanted) AS selected, title, category,
       coalesce(text <> '', false) AS sendable,
       CASE WHEN regexp_full_match(expected_response, '[0-9]+([.][0-9]+)?%')
            THEN selected * rtrim(expected_response, '%')::DOUBLE / 100 END AS expected_responses
FROM (SELECT *, (SELECT count(*) FROM churn_scores WHERE {_AT_RISK_IN_TIER}) AS tier_customers FROM ({_REQUESTS}))"""

SEND_CAMPAIGNS = f"""
SELECT campaign_id, customer_id, churn_probability AS risk_level,
       replace(text, '[고객명]', coalesce(customer_name, '고객')) AS message,
       CASE WHEN NOT send_now THEN asked_at::DATE + to_minutes(coalesce(scheduled_minute, 0)) ELSE asked_at
       END AS sent_time,
       CASE WHEN NOT send_now THEN '예약됨' ELSE '발송 완료' END AS status
FROM (
    SELECT *, clientnum AS customer_id, {to_utc("requested_at")} AS asked_at
    FROM ({_REQUESTS}) JOIN churn_scores ON {_AT_RISK_IN_TIER} WHERE text <> ''
    QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY churn_probability DESC, clientnum) <= wanted)
ANTI JOIN message_log USING (campaign_id, customer_id)"""

MESSAGE_HISTORY_VIEW = f"""
SELECT DISTINCT message_id, customer_id, printf('%.1f%%', {number("risk_level")} * 100) AS risk_text,
       strftime({to_utc("sent_time")}, '%Y-%m-%d %H:%M') AS sent_text, status, message
FROM message_log"""

MESSAGE_HISTORY_KPIS = (
    f"SELECT {STATUS_COUNTS} FROM (SELECT DISTINCT * FROM message_log)"
)

CAMPAIGN_RESPONSE_RATES = f"""
SELECT campaign_id, count(*) AS recipients, count(*) FILTER (in_ledger) AS tracked,
       count(*) FILTER (bought) AS responded, responded / nullif(tracked, 0) AS response_rate
FROM (
    SELECT campaign_id, EXISTS (SELECT * FROM account_events WHERE clientnum = customer_id) AS in_ledger,
           EXISTS (
               SELECT * FROM account_events
               WHERE clientnum = customer_id AND event_type = 'purchase'
                 AND {to_utc("event_time")} > sent_at AND {to_utc("event_time")} <= sent_at + INTERVAL 14 DAYS) AS bought
    FROM (
        SELECT campaign_id, customer_id, min({to_utc("sent_time")}) AS sent_at
        FROM message_log WHERE status = '발송 완료' AND sent_time IS NOT NULL GROUP BY ALL))
GROUP BY campaign_id"""

TEMPLATE_RESPONSE_RATES = f"""
WITH filed AS (
    SELECT campaign_id, min(template_id) AS template_id
    FROM (FROM past_campaigns UNION ALL SELECT campaign_id, template_id FROM campaign_requests) GROUP BY ALL),
sent AS (
    SELECT message_id, template_id, (
        SELECT list(response_type) FROM message_responses AS r
        WHERE r.message_id = m.message_id
          AND responded_at > sent_time AND {to_utc("responded_at")} <= {to_utc("sent_time")} + INTERVAL 14 DAYS) AS kinds
    FROM (SELECT DISTINCT * FROM message_log WHERE status = '발송 완료' AND sent_time IS NOT NULL) AS m
    JOIN filed USING (campaign_id))
SELECT template_id, title, count(message_id) AS messages, count(*) FILTER ('open' IN kinds) AS opened,
       count(*) FILTER (kinds && ['click', 'reply']) AS responded, count(*) FILTER ('opt_out' IN kinds) AS opted_out,
       responded / nullif(messages, 0) AS response_rate,
       CASE WHEN regexp_full_match(expected_response, '[0-9]+([.][0-9]+)?%')
            THEN rtrim(expected_response, '%')::DOUBLE / 100 END AS expected_rate
FROM message_templates LEFT JOIN sent USING (template_id) GROUP BY template_id, title, expected_response"""
