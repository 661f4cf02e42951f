-- Calls, answers, talk time and attempts per vendor, campaign and month (NULL vendor is a group).
WITH u AS (
  SELECT vendor_id, campaign_id, CAST(date_trunc('month', event_at) AS DATE) AS month, 1 AS calls,
         CASE WHEN call_status = 'ANSWERED' THEN 1 ELSE 0 END AS answered,
         CASE WHEN call_status = 'ANSWERED' AND duration_sec > 0 THEN duration_sec ELSE 0 END AS talk,
         0 AS attempts, 0 AS connected
  FROM (SELECT DISTINCT * FROM calls)
  UNION ALL
  SELECT vendor_id, campaign_id, CAST(date_trunc('month', attempted_at) AS DATE), 0, 0, 0, 1,
         CASE WHEN dialer_result = 'CONNECTED' THEN 1 ELSE 0 END
  FROM call_attempts)
SELECT vendor_id, campaign_id, month, CAST(SUM(calls) AS BIGINT) AS calls,
       CAST(SUM(answered) AS BIGINT) AS answered_calls,
       CAST(SUM(answered) AS DOUBLE) / NULLIF(SUM(calls), 0) AS answer_rate,
       CAST(SUM(talk) AS BIGINT) AS talk_seconds, CAST(SUM(attempts) AS BIGINT) AS attempts,
       CAST(SUM(connected) AS BIGINT) AS connected_attempts
FROM u GROUP BY vendor_id, campaign_id, month
