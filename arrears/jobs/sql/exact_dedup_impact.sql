-- Recovery before and after removing exact duplicate payment rows, in crore.
WITH d AS (SELECT DISTINCT * FROM payments),
     r AS (SELECT COUNT(*) AS n, COUNT(DISTINCT payment_id) AS ids,
                  COALESCE(SUM(amount) FILTER (WHERE payment_status = 'SUCCESS' AND amount > 0), 0) AS rec
           FROM payments),
     u AS (SELECT COUNT(*) AS n,
                  COALESCE(SUM(amount) FILTER (WHERE payment_status = 'SUCCESS' AND amount > 0), 0) AS rec
           FROM d)
SELECT CAST(r.n AS BIGINT) AS raw_rows, CAST(u.n AS BIGINT) AS distinct_rows,
       CAST(r.ids AS BIGINT) AS distinct_payment_ids, CAST(r.n - u.n AS BIGINT) AS exact_duplicate_rows,
       CAST(r.rec AS DOUBLE) / 1e7 AS raw_recovery_cr, CAST(u.rec AS DOUBLE) / 1e7 AS dedup_recovery_cr
FROM r, u
