-- Promises per status split by maturity at 2026-08-31 23:59:59.
WITH d AS (SELECT DISTINCT * FROM promises_to_pay)
SELECT status, CAST(COUNT(*) AS BIGINT) AS promises,
       CAST(COUNT(*) FILTER (WHERE promised_at <= TIMESTAMP '2026-08-31 23:59:59') AS BIGINT) AS matured,
       CAST(COUNT(*) FILTER (WHERE promised_at > TIMESTAMP '2026-08-31 23:59:59') AS BIGINT) AS not_matured,
       CAST(COUNT(*) FILTER (WHERE promised_at IS NULL) AS BIGINT) AS no_date
FROM d GROUP BY status
