-- Per-account promise history before 2026-09-01 (spine: distinct account ids).
WITH spine AS (SELECT DISTINCT account_id FROM accounts WHERE account_id IS NOT NULL),
     p AS (SELECT account_id, COUNT(*) AS created, COUNT(*) FILTER (WHERE status = 'KEPT') AS kept,
                  COUNT(*) FILTER (WHERE status = 'BROKEN') AS broken
           FROM (SELECT DISTINCT * FROM promises_to_pay)
           WHERE created_at < TIMESTAMP '2026-09-01 00:00:00' GROUP BY account_id),
     t AS (SELECT account_id, COUNT(*) AS attempts FROM call_attempts
           WHERE attempted_at < TIMESTAMP '2026-09-01 00:00:00' GROUP BY account_id)
SELECT s.account_id, CAST(COALESCE(created, 0) AS BIGINT) AS ptp_created,
       CAST(COALESCE(kept, 0) AS BIGINT) AS ptp_kept, CAST(COALESCE(broken, 0) AS BIGINT) AS ptp_broken,
       CAST(COALESCE(created, 0) AS DOUBLE) / NULLIF(attempts, 0) AS ptp_per_attempt,
       CAST(COALESCE(kept, 0) AS DOUBLE) / NULLIF(COALESCE(kept, 0) + COALESCE(broken, 0), 0) AS kept_rate
FROM spine s LEFT JOIN p ON s.account_id = p.account_id LEFT JOIN t ON s.account_id = t.account_id
