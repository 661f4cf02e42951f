-- Daily calls, contact rate and recovery against the previous 28 days' non-null values.
WITH /*golden_payments*/,
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-01-01', DATE '2026-09-01', INTERVAL 1 DAY) t(d)),
c AS (SELECT CAST(event_at AS DATE) AS day, COUNT(*) AS calls,
             COUNT(*) FILTER (WHERE call_status = 'ANSWERED') AS answered
      FROM (SELECT DISTINCT * FROM calls) GROUP BY 1),
r AS (SELECT CAST(event_at AS DATE) AS day, SUM(amount) AS recovery FROM gp WHERE is_valid_recovery = 1 GROUP BY 1),
k AS (SELECT 'calls' AS kpi, days.day, CAST(COALESCE(c.calls, 0) AS DOUBLE) AS value
      FROM days LEFT JOIN c ON days.day = c.day
      UNION ALL
      SELECT 'contact_rate', days.day, CAST(c.answered AS DOUBLE) / NULLIF(COALESCE(c.calls, 0), 0)
      FROM days LEFT JOIN c ON days.day = c.day
      UNION ALL
      SELECT 'recovery', days.day, CAST(COALESCE(r.recovery, 0) AS DOUBLE)
      FROM days LEFT JOIN r ON days.day = r.day),
b AS (SELECT kpi, day, value,
             COUNT(value) OVER w AS n, AVG(value) OVER w AS m, STDDEV_SAMP(value) OVER w AS s
      FROM k WINDOW w AS (PARTITION BY kpi ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT kpi, day, value, CASE WHEN n >= 2 THEN m END AS baseline_mean, CASE WHEN n >= 2 THEN s END AS baseline_sd,
       (value - CASE WHEN n >= 2 THEN m END) / NULLIF(CASE WHEN n >= 2 THEN s END, 0) AS z,
       COALESCE(ABS((value - CASE WHEN n >= 2 THEN m END) / NULLIF(CASE WHEN n >= 2 THEN s END, 0)) > 3, FALSE)
         AS anomaly_flag
FROM b
