-- Monthly calls, answers, attempts, promises, contact rate and promise rate.
WITH c AS (SELECT CAST(date_trunc('month', event_at) AS DATE) AS m, COUNT(*) AS calls,
                  COUNT(*) FILTER (WHERE call_status = 'ANSWERED') AS answered_calls
           FROM (SELECT DISTINCT * FROM calls) GROUP BY 1),
     a AS (SELECT CAST(date_trunc('month', attempted_at) AS DATE) AS m, COUNT(*) AS attempts,
                  COUNT(DISTINCT account_id) AS accounts_attempted FROM call_attempts GROUP BY 1),
     p AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS m, COUNT(*) AS promises,
                  COUNT(DISTINCT account_id) AS accounts_with_ptp
           FROM (SELECT DISTINCT * FROM promises_to_pay) GROUP BY 1),
     months AS (SELECT m FROM c UNION SELECT m FROM a UNION SELECT m FROM p)
SELECT months.m AS month, CAST(COALESCE(calls, 0) AS BIGINT) AS calls,
       CAST(COALESCE(answered_calls, 0) AS BIGINT) AS answered_calls,
       CAST(COALESCE(attempts, 0) AS BIGINT) AS attempts,
       CAST(COALESCE(accounts_attempted, 0) AS BIGINT) AS accounts_attempted,
       CAST(COALESCE(promises, 0) AS BIGINT) AS promises,
       CAST(COALESCE(accounts_with_ptp, 0) AS BIGINT) AS accounts_with_ptp,
       CAST(COALESCE(answered_calls, 0) AS DOUBLE) / NULLIF(COALESCE(calls, 0), 0) AS contact_rate,
       CAST(COALESCE(accounts_with_ptp, 0) AS DOUBLE) / NULLIF(COALESCE(accounts_attempted, 0), 0) AS ptp_rate
FROM months LEFT JOIN c ON months.m = c.m LEFT JOIN a ON months.m = a.m LEFT JOIN p ON months.m = p.m
