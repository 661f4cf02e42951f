-- Raw staging against clean (golden SQL layer) payments: rows and successful recovery.
WITH raw_p AS (SELECT *, row_number() OVER () AS srn FROM payments),
ranked AS (SELECT *, ROW_NUMBER() OVER (
             PARTITION BY payment_id
             ORDER BY (CAST(account_id IS NOT NULL AS INTEGER) + CAST(borrower_id IS NOT NULL AS INTEGER)
                       + CAST(event_at IS NOT NULL AS INTEGER) + CAST(payment_reference IS NOT NULL AS INTEGER)
                       + CAST(amount IS NOT NULL AS INTEGER) + CAST(payment_status IS NOT NULL AS INTEGER)
                       + CAST(payment_method IS NOT NULL AS INTEGER) + CAST(provider_id IS NOT NULL AS INTEGER)) DESC,
                      event_at DESC NULLS LAST, srn ASC) AS rk
           FROM raw_p WHERE payment_id IS NOT NULL)
SELECT 'Raw staging' AS dataset, CAST(COUNT(*) AS BIGINT) AS payment_rows,
       CAST(COALESCE(SUM(amount) FILTER (WHERE payment_status = 'SUCCESS' AND amount > 0), 0) AS DECIMAL(28, 2))
         AS successful_recovery
FROM payments
UNION ALL
SELECT 'Golden', COUNT(*), COALESCE(SUM(amount) FILTER (WHERE payment_status = 'SUCCESS' AND amount > 0), 0)
FROM ranked WHERE rk = 1
