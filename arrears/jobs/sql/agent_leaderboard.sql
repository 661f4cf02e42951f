-- Top five agents per month by latest-touch recovery per logged hour (at least 20 hours; ties kept).
WITH /*golden_payments*/, /*golden_calls*/, /*touches*/, /*latest_touch*/,
s AS (SELECT agent_id,
             CASE WHEN regexp_full_match(login_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                  THEN try_strptime(replace(login_at, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS a,
             CASE WHEN regexp_full_match(logout_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                  THEN try_strptime(replace(logout_at, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS b
      FROM agent_sessions),
h AS (SELECT agent_id, CAST(date_trunc('month', a) AS DATE) AS month,
             SUM(CAST(epoch_us(b) - epoch_us(a) AS DOUBLE) / 3600000000.0) AS hours
      FROM s WHERE agent_id IS NOT NULL AND epoch_us(b) - epoch_us(a) > 0 GROUP BY 1, 2),
r AS (SELECT agent_id, CAST(date_trunc('month', pay_at) AS DATE) AS month, SUM(amount) AS rec
      FROM attributed WHERE agent_id IS NOT NULL GROUP BY 1, 2),
k AS (SELECT agent_id, month FROM h UNION SELECT agent_id, month FROM r),
per AS (
SELECT k.agent_id, k.month, CAST(COALESCE(r.rec, 0) AS DECIMAL(28, 2)) AS associated_recovery,
       COALESCE(h.hours, 0.0) AS logged_hours,
       CAST(COALESCE(r.rec, 0) AS DOUBLE) / NULLIF(COALESCE(h.hours, 0.0), 0) AS recovery_per_hour
FROM k LEFT JOIN h ON k.agent_id = h.agent_id AND k.month = h.month
LEFT JOIN r ON k.agent_id = r.agent_id AND k.month = r.month)
SELECT month, CAST(rnk AS INTEGER) AS rank, agent_id, associated_recovery, logged_hours, recovery_per_hour
FROM (SELECT *, RANK() OVER (PARTITION BY month ORDER BY recovery_per_hour DESC NULLS LAST) AS rnk
      FROM per WHERE logged_hours >= 20.0)
WHERE rnk <= 5
