-- Shared fragment: the account feature table as CTE "ft" (needs a one-row CTE "as_of_time"
-- holding the as-of time in column ts). Later events are left out before any other rule.
ft AS (
WITH payments AS (SELECT * FROM main.payments WHERE event_at < (SELECT ts FROM as_of_time)),
calls AS (SELECT * FROM main.calls WHERE event_at < (SELECT ts FROM as_of_time)),
message_events AS (SELECT * FROM main.message_events WHERE event_at < (SELECT ts FROM as_of_time)),
field_visits AS (SELECT * FROM main.field_visits WHERE visited_at < (SELECT ts FROM as_of_time)),
/*golden_payments*/, /*golden_calls*/, /*touches*/, /*latest_touch*/,
raw_acc AS (SELECT *, row_number() OVER () AS srn FROM accounts),
spine AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY account_id
                                                      ORDER BY outstanding_amount DESC NULLS LAST, srn) AS rk
                         FROM raw_acc WHERE account_id IS NOT NULL) WHERE rk = 1),
fc AS (SELECT account_id, COUNT(*) AS calls, COUNT(*) FILTER (WHERE call_status = 'ANSWERED') AS answered,
              MAX(event_at) AS last_call_at
       FROM (SELECT DISTINCT * FROM calls) GROUP BY account_id),
fa AS (SELECT account_id, COUNT(*) AS attempts FROM call_attempts WHERE attempted_at < (SELECT ts FROM as_of_time) GROUP BY account_id),
fm AS (SELECT account_id, COUNT(DISTINCT message_id) FILTER (WHERE channel = 'SMS') AS sms,
              COUNT(DISTINCT message_id) FILTER (WHERE channel = 'WHATSAPP') AS wa,
              COUNT(DISTINCT message_id) FILTER (WHERE channel = 'WHATSAPP' AND delivery_status = 'READ') AS wa_read,
              MAX(event_at) FILTER (WHERE channel = 'SMS') AS last_sms,
              MAX(event_at) FILTER (WHERE channel = 'WHATSAPP') AS last_wa
       FROM message_events GROUP BY account_id),
fp AS (SELECT account_id, COUNT(*) AS created, COUNT(*) FILTER (WHERE status = 'KEPT') AS kept,
              COUNT(*) FILTER (WHERE status = 'BROKEN') AS broken
       FROM (SELECT DISTINCT * FROM promises_to_pay) WHERE created_at < (SELECT ts FROM as_of_time) GROUP BY account_id),
fy AS (SELECT account_id, COUNT(*) AS n, SUM(amount) AS amt, MAX(pay_at) AS last_pay, AVG(days_since_touch) AS days
       FROM attributed GROUP BY account_id)
SELECT s.account_id, s.risk_segment, s.loan_type, s.dpd, s.outstanding_amount, s.principal_amount, s.status,
       CAST(COALESCE(fc.calls, 0) AS BIGINT) AS call_count, CAST(COALESCE(fc.answered, 0) AS BIGINT) AS answered_count,
       CAST(COALESCE(fa.attempts, 0) AS BIGINT) AS attempt_count,
       CAST(fc.answered AS DOUBLE) / NULLIF(fc.calls, 0) AS contact_rate, fc.last_call_at,
       CAST(FLOOR((epoch_us((SELECT ts FROM as_of_time)) - epoch_us(fc.last_call_at)) / 86400000000) AS INTEGER)
         AS days_since_last_call,
       CAST(COALESCE(fm.sms, 0) AS BIGINT) AS sms_messages, CAST(COALESCE(fm.wa, 0) AS BIGINT) AS whatsapp_messages,
       CAST(COALESCE(fm.wa_read, 0) AS BIGINT) AS whatsapp_read, fm.last_sms AS last_sms_at, fm.last_wa AS last_whatsapp_at,
       CAST(fm.account_id IS NOT NULL AS INTEGER) AS digital_engaged,
       CAST(COALESCE(fp.created, 0) AS BIGINT) AS ptp_created, CAST(COALESCE(fp.kept, 0) AS BIGINT) AS ptp_kept,
       CAST(COALESCE(fp.broken, 0) AS BIGINT) AS ptp_broken,
       CAST(COALESCE(fp.created, 0) AS DOUBLE) / NULLIF(fa.attempts, 0) AS ptp_per_attempt,
       CAST(COALESCE(fp.kept, 0) AS DOUBLE) / NULLIF(COALESCE(fp.kept, 0) + COALESCE(fp.broken, 0), 0) AS kept_rate,
       CAST(COALESCE(fy.n, 0) AS BIGINT) AS successful_payments,
       CAST(fy.amt AS DECIMAL(28, 2)) AS successful_amount, fy.last_pay AS last_payment_at,
       fy.days AS avg_days_touch_to_payment
FROM spine s LEFT JOIN fc ON s.account_id = fc.account_id LEFT JOIN fa ON s.account_id = fa.account_id
LEFT JOIN fm ON s.account_id = fm.account_id LEFT JOIN fp ON s.account_id = fp.account_id
LEFT JOIN fy ON s.account_id = fy.account_id)
