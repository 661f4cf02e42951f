-- Session totals and valid logged hours (mean, interpolated median, max; 2 decimals).
WITH p AS (
  SELECT CASE WHEN regexp_full_match(login_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
              THEN try_strptime(replace(login_at, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS a,
         CASE WHEN regexp_full_match(logout_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
              THEN try_strptime(replace(logout_at, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS b
  FROM agent_sessions),
h AS (SELECT CAST(epoch_us(b) - epoch_us(a) AS DOUBLE) / 3600000000.0 AS hours FROM p)
SELECT CAST(COUNT(*) AS BIGINT) AS total_sessions,
       CAST(COUNT(*) FILTER (WHERE hours > 0) AS BIGINT) AS valid_sessions,
       CAST(COUNT(*) FILTER (WHERE hours IS NULL OR hours <= 0) AS BIGINT) AS invalid_sessions,
       ROUND(AVG(hours) FILTER (WHERE hours > 0), 2) AS mean_hours,
       ROUND(MEDIAN(hours) FILTER (WHERE hours > 0), 2) AS median_hours,
       ROUND(MAX(hours) FILTER (WHERE hours > 0), 2) AS max_hours
FROM h
