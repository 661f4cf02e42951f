-- Reached against unreached accounts and all against still-open accounts.
WITH /*golden_payments*/,
raw_a AS (SELECT *, row_number() OVER () AS srn FROM accounts),
spine AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY account_id
                                                      ORDER BY outstanding_amount DESC NULLS LAST, srn) AS rk
                         FROM raw_a WHERE account_id IS NOT NULL) WHERE rk = 1),
reached AS (SELECT DISTINCT account_id FROM calls),
rec AS (SELECT account_id, SUM(amount) AS recovery FROM gp WHERE is_valid_recovery = 1 GROUP BY account_id),
cur AS (SELECT account_id, status FROM (
          SELECT *, ROW_NUMBER() OVER (PARTITION BY account_id ORDER BY event_at DESC, recorded_at DESC, status) AS rk
          FROM account_status_history
          WHERE recorded_at <= TIMESTAMP '2026-08-31 23:59:59' AND event_at IS NOT NULL AND status IS NOT NULL)
        WHERE rk = 1),
acc AS (SELECT s.account_id, s.outstanding_amount, s.dpd, r.account_id IS NOT NULL AS is_reached,
               COALESCE(rec.recovery, 0) AS recovery,
               cur.status IS NULL OR cur.status NOT IN ('PAID', 'CLOSED', 'WRITEOFF') AS is_open
        FROM spine s LEFT JOIN reached r ON s.account_id = r.account_id
        LEFT JOIN rec ON s.account_id = rec.account_id LEFT JOIN cur ON s.account_id = cur.account_id),
g AS (SELECT CASE WHEN is_reached THEN 'reached' ELSE 'unreached' END AS group_name, * FROM acc
      UNION ALL SELECT 'all', * FROM acc
      UNION ALL SELECT 'still_open', * FROM acc WHERE is_open)
SELECT group_name, CAST(COUNT(*) AS BIGINT) AS accounts, AVG(CAST(outstanding_amount AS DOUBLE)) AS mean_outstanding,
       AVG(dpd) AS mean_dpd, CAST(SUM(recovery) AS DECIMAL(28, 2)) AS recovery,
       CAST(SUM(recovery) AS DOUBLE) / COUNT(*) AS recovery_per_account
FROM g GROUP BY group_name
