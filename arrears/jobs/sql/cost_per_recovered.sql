-- Cost per rupee recovered by month and vendor at 2 rupees per dialer attempt and 1.5 per
-- answered talk minute; recovery is latest-touch recovery of the vendor's calls.
WITH /*golden_payments*/, /*golden_calls*/, /*touches*/, /*latest_touch*/,
att AS (SELECT CAST(date_trunc('month', attempted_at) AS DATE) AS month, vendor_id, COUNT(*) AS attempts,
               0.0 AS talk_minutes, 0.0 AS rec FROM call_attempts GROUP BY 1, 2),
talk AS (SELECT CAST(date_trunc('month', event_at) AS DATE) AS month, vendor_id, 0 AS attempts,
                SUM(duration_sec) / 60.0 AS talk_minutes, 0.0 AS rec
         FROM (SELECT DISTINCT * FROM calls) WHERE call_status = 'ANSWERED' AND duration_sec > 0 GROUP BY 1, 2),
rec AS (SELECT CAST(date_trunc('month', pay_at) AS DATE) AS month, vendor_id, 0 AS attempts, 0.0 AS talk_minutes,
               CAST(SUM(amount) AS DOUBLE) AS rec
        FROM attributed WHERE channel = 'CALL' GROUP BY 1, 2),
u AS (SELECT month, vendor_id, SUM(attempts) AS attempts, SUM(talk_minutes) AS talk_minutes, SUM(rec) AS rec
      FROM (SELECT * FROM att UNION ALL SELECT * FROM talk UNION ALL SELECT * FROM rec) GROUP BY 1, 2)
SELECT month, vendor_id, CAST(attempts AS BIGINT) AS attempts, CAST(talk_minutes AS DOUBLE) AS talk_minutes,
       attempts * 2.0 + COALESCE(talk_minutes, 0.0) * 1.5 AS cost, CAST(rec AS DOUBLE) AS associated_recovery,
       (attempts * 2.0 + COALESCE(talk_minutes, 0.0) * 1.5) / NULLIF(rec, 0) AS cost_per_rupee_recovered
FROM u
