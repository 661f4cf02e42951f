-- Per-agent tenure, valid logged hours, calls, answers and latest-touch recovery before 2026-09-01.
WITH /*golden_payments*/, /*golden_calls*/, /*touches*/, /*latest_touch*/,
raw_g AS (SELECT *, row_number() OVER () AS srn FROM agents),
ga AS (SELECT agent_id, joined_at FROM (
         SELECT *, ROW_NUMBER() OVER (PARTITION BY agent_id ORDER BY updated_at DESC NULLS FIRST, srn DESC) AS rk
         FROM raw_g WHERE agent_id IS NOT NULL) WHERE rk = 1),
s AS (SELECT agent_id,
             CASE WHEN regexp_full_match(login_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                  THEN try_strptime(replace(login_at, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS a,
             CASE WHEN regexp_full_match(logout_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                  THEN try_strptime(replace(logout_at, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS b
      FROM agent_sessions),
h AS (SELECT agent_id, SUM(CAST(epoch_us(b) - epoch_us(a) AS DOUBLE) / 3600000000.0) AS hours
      FROM s WHERE epoch_us(b) - epoch_us(a) > 0 AND a < TIMESTAMP '2026-09-01 00:00:00' GROUP BY agent_id),
c AS (SELECT agent_id, COUNT(*) AS calls, COUNT(*) FILTER (WHERE call_status = 'ANSWERED') AS answered
      FROM (SELECT DISTINCT * FROM calls) WHERE event_at < TIMESTAMP '2026-09-01 00:00:00' GROUP BY agent_id),
r AS (SELECT agent_id, SUM(amount) AS rec FROM attributed
      WHERE agent_id IS NOT NULL AND pay_at < TIMESTAMP '2026-09-01 00:00:00' GROUP BY agent_id)
SELECT ga.agent_id,
       CAST(CASE WHEN ga.joined_at IS NULL THEN NULL
                 ELSE (2026 - year(ga.joined_at)) * 12 + (9 - month(ga.joined_at))
                      - CASE WHEN strftime(TIMESTAMP '2026-09-01 00:00:00', '%d %H:%M:%S.%f')
                                  < strftime(ga.joined_at, '%d %H:%M:%S.%f') THEN 1 ELSE 0 END END AS INTEGER)
         AS tenure_months,
       COALESCE(h.hours, 0.0) AS logged_hours, CAST(COALESCE(c.calls, 0) AS BIGINT) AS calls,
       CAST(COALESCE(c.answered, 0) AS BIGINT) AS answered, CAST(COALESCE(r.rec, 0) AS DECIMAL(28, 2)) AS recovery,
       CAST(COALESCE(c.calls, 0) AS DOUBLE) / NULLIF(COALESCE(h.hours, 0.0), 0) AS calls_per_hour,
       CAST(COALESCE(c.answered, 0) AS DOUBLE) / NULLIF(COALESCE(h.hours, 0.0), 0) AS answered_per_hour,
       CAST(COALESCE(r.rec, 0) AS DOUBLE) / NULLIF(COALESCE(h.hours, 0.0), 0) AS recovery_per_hour
FROM ga LEFT JOIN h ON ga.agent_id = h.agent_id LEFT JOIN c ON ga.agent_id = c.agent_id
LEFT JOIN r ON ga.agent_id = r.agent_id
