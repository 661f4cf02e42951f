-- Months where the pooled change in recovery per eligible account opposes every segment's change.
WITH /*golden_payments*/,
per AS (SELECT CAST(date_trunc('month', event_at) AS DATE) AS month FROM gp
        WHERE is_valid_recovery = 1 AND event_at IS NOT NULL),
months AS (SELECT CAST(m AS DATE) AS month
           FROM (SELECT MIN(month) AS lo, MAX(month) AS hi FROM per),
                range(lo, hi + INTERVAL 1 MONTH, INTERVAL 1 MONTH) t(m)),
acc AS (SELECT account_id, MIN(opened_at) AS opened_at, MIN(risk_segment) AS seg
        FROM accounts WHERE account_id IS NOT NULL GROUP BY account_id),
segs AS (SELECT DISTINCT seg FROM acc),
elig AS (SELECT m.month, s.seg,
                (SELECT COUNT(*) FROM acc WHERE acc.seg IS NOT DISTINCT FROM s.seg
                                            AND acc.opened_at < m.month + INTERVAL 1 MONTH) AS n
         FROM months m, segs s),
rec AS (SELECT a.seg, CAST(date_trunc('month', g.event_at) AS DATE) AS month, SUM(g.amount) AS r
        FROM gp g JOIN acc a ON g.account_id = a.account_id WHERE g.is_valid_recovery = 1 GROUP BY 1, 2),
seg AS (SELECT e.month, e.seg, e.n, COALESCE(rec.r, 0) AS r,
               CAST(COALESCE(rec.r, 0) AS DOUBLE) / NULLIF(e.n, 0) AS ratio
        FROM elig e LEFT JOIN rec ON e.seg IS NOT DISTINCT FROM rec.seg AND e.month = rec.month),
segc AS (SELECT month, ratio - LAG(ratio) OVER (PARTITION BY seg ORDER BY month) AS change FROM seg),
pooled AS (SELECT month, CAST(SUM(r) AS DOUBLE) / NULLIF(SUM(n), 0) AS ratio FROM seg GROUP BY month),
pc AS (SELECT month, ratio - LAG(ratio) OVER (ORDER BY month) AS pooled_change FROM pooled),
cnt AS (SELECT month, COUNT(*) FILTER (WHERE change > 0) AS up, COUNT(*) FILTER (WHERE change < 0) AS down,
               COUNT(change) AS defined
        FROM segc GROUP BY month)
SELECT pc.month, pc.pooled_change, CAST(COALESCE(up, 0) AS INTEGER) AS segments_up,
       CAST(COALESCE(down, 0) AS INTEGER) AS segments_down,
       CAST(COALESCE((pc.pooled_change > 0 AND defined > 0 AND down = defined)
                     OR (pc.pooled_change < 0 AND defined > 0 AND up = defined), FALSE) AS INTEGER) AS reversal_flag
FROM pc LEFT JOIN cnt ON pc.month = cnt.month
WHERE pc.month > (SELECT MIN(month) FROM months)
