-- Most complete payment version per id, scored on the raw borrower (scan-order row number as
-- the source position).
WITH raw_p AS (SELECT *, row_number() OVER () AS srn FROM payments),
ranked AS (SELECT *, ROW_NUMBER() OVER (
             PARTITION BY payment_id
             ORDER BY (CAST(account_id IS NOT NULL AS INTEGER) + CAST(borrower_id IS NOT NULL AS INTEGER)
                       + CAST(event_at IS NOT NULL AS INTEGER) + CAST(payment_reference IS NOT NULL AS INTEGER)
                       + CAST(amount IS NOT NULL AS INTEGER) + CAST(payment_status IS NOT NULL AS INTEGER)
                       + CAST(payment_method IS NOT NULL AS INTEGER) + CAST(provider_id IS NOT NULL AS INTEGER)) DESC,
                      event_at DESC NULLS LAST, srn ASC) AS rk
           FROM raw_p WHERE payment_id IS NOT NULL)
SELECT payment_id, account_id, borrower_id, event_at, payment_reference, amount, payment_status,
       payment_method, provider_id, ingested_at
FROM ranked WHERE rk = 1
