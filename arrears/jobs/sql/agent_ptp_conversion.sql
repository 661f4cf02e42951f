-- Promise outcomes and kept rate per agent_id and created month (exact copies removed).
WITH d AS (SELECT DISTINCT * FROM promises_to_pay)
SELECT agent_id, CAST(date_trunc('month', created_at) AS DATE) AS created_month, CAST(COUNT(*) AS BIGINT) AS promises,
       CAST(COUNT(*) FILTER (WHERE status = 'KEPT') AS BIGINT) AS kept,
       CAST(COUNT(*) FILTER (WHERE status = 'BROKEN') AS BIGINT) AS broken,
       CAST(COUNT(*) FILTER (WHERE status = 'OPEN') AS BIGINT) AS open,
       CAST(COUNT(*) FILTER (WHERE status = 'CANCELLED') AS BIGINT) AS cancelled,
       ROUND(CAST(COUNT(*) FILTER (WHERE status = 'KEPT') AS DOUBLE) * 100.0
             / NULLIF(COUNT(*) FILTER (WHERE status IN ('KEPT', 'BROKEN')), 0), 2) AS kept_rate_pct
FROM d GROUP BY 1, 2
