-- Every raw row removed as an exact copy of an earlier row, for borrowers, calls and payments.
WITH b AS (SELECT *, row_number() OVER () AS srn FROM borrowers),
c AS (SELECT *, row_number() OVER () AS srn FROM calls),
p AS (SELECT *, row_number() OVER () AS srn FROM payments),
bd AS (SELECT borrower_id AS id, srn, ROW_NUMBER() OVER (
         PARTITION BY borrower_id, name, phone, email, city, created_at, updated_at, state ORDER BY srn) AS k FROM b),
cd AS (SELECT call_id AS id, srn, ROW_NUMBER() OVER (
         PARTITION BY call_id, account_id, borrower_id, event_at, agent_id, campaign_id, direction, vendor_id,
                      call_status, duration_sec, timezone, ingested_at ORDER BY srn) AS k FROM c),
pd AS (SELECT payment_id AS id, srn, ROW_NUMBER() OVER (
         PARTITION BY payment_id, account_id, borrower_id, event_at, payment_reference, amount, payment_status,
                      payment_method, provider_id, ingested_at ORDER BY srn) AS k FROM p),
removed AS (SELECT 'borrowers' AS dataset, id, srn FROM bd WHERE k > 1
            UNION ALL SELECT 'calls', id, srn FROM cd WHERE k > 1
            UNION ALL SELECT 'payments', id, srn FROM pd WHERE k > 1)
SELECT dataset, id AS record_id, 'EXACT_DUPLICATE' AS reason_code, 'REJECT' AS action,
       'exact copy of an earlier row; source row ' || CAST(srn AS VARCHAR) AS detail
FROM removed
