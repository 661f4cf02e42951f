-- Monthly duplicate rate, negative amounts and raw-to-golden recovery gap.
WITH /*golden_payments*/,
r AS (SELECT CAST(date_trunc('month', event_at) AS DATE) AS month, COUNT(*) AS raw_rows,
             COUNT(*) FILTER (WHERE amount < 0) AS negative_amounts,
             COALESCE(SUM(amount) FILTER (WHERE payment_status = 'SUCCESS' AND amount > 0), 0) AS raw_recovery
      FROM payments GROUP BY 1),
g AS (SELECT CAST(date_trunc('month', event_at) AS DATE) AS month, COUNT(*) AS golden_rows,
             COALESCE(SUM(amount) FILTER (WHERE is_valid_recovery = 1), 0) AS golden_recovery
      FROM gp GROUP BY 1)
SELECT r.month, CAST(r.raw_rows AS BIGINT) AS raw_rows,
       CAST(r.raw_rows - COALESCE(g.golden_rows, 0) AS DOUBLE) / NULLIF(r.raw_rows, 0) AS duplicate_rate,
       CAST(r.negative_amounts AS BIGINT) AS negative_amounts,
       CAST(r.raw_recovery AS DECIMAL(28, 2)) AS raw_recovery,
       CAST(COALESCE(g.golden_recovery, 0) AS DECIMAL(28, 2)) AS golden_recovery,
       CAST(r.raw_recovery - COALESCE(g.golden_recovery, 0) AS DECIMAL(28, 2)) AS recovery_gap
FROM r LEFT JOIN g ON r.month = g.month
