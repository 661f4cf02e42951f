-- Per-account call and attempt activity before 2026-09-01 (spine: distinct account ids).
WITH spine AS (SELECT DISTINCT account_id FROM accounts WHERE account_id IS NOT NULL),
     c AS (SELECT account_id, COUNT(*) AS calls, COUNT(*) FILTER (WHERE call_status = 'ANSWERED') AS answered,
                  MAX(event_at) AS last_call_at
           FROM (SELECT DISTINCT * FROM calls)
           WHERE event_at < TIMESTAMP '2026-09-01 00:00:00' GROUP BY account_id),
     t AS (SELECT account_id, COUNT(*) AS attempts FROM call_attempts
           WHERE attempted_at < TIMESTAMP '2026-09-01 00:00:00' GROUP BY account_id)
SELECT s.account_id, CAST(COALESCE(calls, 0) AS BIGINT) AS call_count,
       CAST(COALESCE(answered, 0) AS BIGINT) AS answered_count,
       CAST(COALESCE(attempts, 0) AS BIGINT) AS attempt_count,
       CAST(answered AS DOUBLE) / NULLIF(calls, 0) AS contact_rate, last_call_at,
       CAST(FLOOR((epoch_us(TIMESTAMP '2026-09-01 00:00:00') - epoch_us(last_call_at)) / 86400000000) AS INTEGER)
         AS days_since_last_call
FROM spine s LEFT JOIN c ON s.account_id = c.account_id LEFT JOIN t ON s.account_id = t.account_id
