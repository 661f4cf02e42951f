-- Invoices per vendor and month against logged attempts and talk minutes.
WITH raw_v AS (SELECT *, row_number() OVER () AS srn FROM vendor_costs),
inv AS (SELECT * FROM raw_v QUALIFY ROW_NUMBER() OVER (PARTITION BY invoice_id ORDER BY issued_at DESC, srn DESC) = 1),
i AS (SELECT vendor_id, CAST(date_trunc('month', cost_month) AS DATE) AS month, SUM(invoice_total) AS invoiced,
             SUM(billed_attempts) AS billed_attempts, SUM(billed_talk_minutes) AS billed_minutes,
             SUM(invoice_total - billed_attempts * rate_per_attempt - billed_talk_minutes * rate_per_talk_minute) AS sum_error,
             MAX(rate_per_attempt) AS ra, MAX(rate_per_talk_minute) AS rm
      FROM inv GROUP BY ALL),
a AS (SELECT vendor_id, CAST(date_trunc('month', attempted_at) AS DATE) AS month, COUNT(*) AS n FROM call_attempts GROUP BY ALL),
c AS (SELECT vendor_id, CAST(date_trunc('month', event_at) AS DATE) AS month,
             COALESCE(SUM(duration_sec) FILTER (WHERE call_status = 'ANSWERED' AND duration_sec > 0), 0) / 60.0 AS minutes
      FROM (SELECT DISTINCT * FROM calls) GROUP BY ALL),
k AS (SELECT vendor_id, month FROM i UNION SELECT vendor_id, month FROM a UNION SELECT vendor_id, month FROM c)
SELECT k.vendor_id, k.month, CAST(invoiced AS DECIMAL(28, 2)) AS invoiced, CAST(billed_attempts AS BIGINT) AS billed_attempts,
       CAST(billed_minutes AS BIGINT) AS billed_minutes, COALESCE(a.n, 0) AS logged_attempts,
       CAST(COALESCE(minutes, 0) AS DOUBLE) AS logged_minutes, CAST(sum_error AS DECIMAL(28, 2)) AS sum_error,
       CAST(invoiced AS DOUBLE) - COALESCE(a.n, 0) * CAST(ra AS DOUBLE) - COALESCE(minutes, 0) * CAST(rm AS DOUBLE) AS overcharge
FROM k LEFT JOIN i ON k.vendor_id IS NOT DISTINCT FROM i.vendor_id AND k.month = i.month
LEFT JOIN a ON k.vendor_id IS NOT DISTINCT FROM a.vendor_id AND k.month = a.month
LEFT JOIN c ON k.vendor_id IS NOT DISTINCT FROM c.vendor_id AND k.month = c.month
