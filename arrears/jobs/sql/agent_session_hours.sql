-- Leniently parsed sessions and their length in hours.
WITH p AS (
  SELECT session_id, agent_id,
         CASE WHEN regexp_full_match(login_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
              THEN try_strptime(replace(login_at, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS login_ts,
         CASE WHEN regexp_full_match(logout_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
              THEN try_strptime(replace(logout_at, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS logout_ts
  FROM agent_sessions)
SELECT session_id, agent_id, login_ts, logout_ts,
       CAST(epoch_us(logout_ts) - epoch_us(login_ts) AS DOUBLE) / 3600000000.0 AS session_hours,
       COALESCE(epoch_us(logout_ts) - epoch_us(login_ts) > 0, FALSE) AS is_valid
FROM p
