-- Pilot difference-in-differences of monthly golden recovery per account (pre Jan-Feb,
-- post Mar-Aug 2026); accounts whose non-null arms disagree, or have none, are left out.
WITH /*golden_payments*/,
arms AS (SELECT account_id, MIN(pilot_arm) AS arm FROM daily_targeting WHERE pilot_arm IS NOT NULL
         GROUP BY account_id HAVING MIN(pilot_arm) = MAX(pilot_arm)),
per AS (SELECT account_id,
               SUM(amount) FILTER (WHERE event_at >= TIMESTAMP '2026-01-01' AND event_at < TIMESTAMP '2026-03-01') AS pre,
               SUM(amount) FILTER (WHERE event_at >= TIMESTAMP '2026-03-01' AND event_at < TIMESTAMP '2026-09-01') AS post
        FROM gp WHERE is_valid_recovery = 1 GROUP BY account_id),
o AS (SELECT a.arm, COALESCE(CAST(p.pre AS DOUBLE), 0) / 2.0 AS pre_o, COALESCE(CAST(p.post AS DOUBLE), 0) / 6.0 AS post_o
      FROM arms a LEFT JOIN per p ON a.account_id = p.account_id),
by_arm AS (SELECT arm, CAST(COUNT(*) AS BIGINT) AS accounts, AVG(pre_o) AS pre_mean, AVG(post_o) AS post_mean,
                  AVG(post_o) - AVG(pre_o) AS change FROM o GROUP BY arm)
SELECT * FROM by_arm
UNION ALL
SELECT 'DID', NULL,
       MAX(pre_mean) FILTER (WHERE arm = 'TREATMENT') - MAX(pre_mean) FILTER (WHERE arm = 'CONTROL'), NULL,
       MAX(change) FILTER (WHERE arm = 'TREATMENT') - MAX(change) FILTER (WHERE arm = 'CONTROL')
FROM by_arm
