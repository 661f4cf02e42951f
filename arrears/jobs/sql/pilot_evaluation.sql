-- Pilot decision table: balance, matching coverage, DID, matched DID and pre-trend checks,
-- then the decision (every check passed).
WITH as_of_time AS (SELECT TIMESTAMP '2026-03-01 00:00:00' AS ts),
/*golden_payments*/, /*golden_calls*/, /*touches*/, /*latest_touch*/, /*feature_table*/,
spine AS (SELECT * FROM ft),
arms AS (SELECT account_id, MIN(pilot_arm) AS arm FROM daily_targeting WHERE pilot_arm IS NOT NULL
         GROUP BY account_id HAVING MIN(pilot_arm) = MAX(pilot_arm)),
long AS (SELECT a.arm, v.covariate, v.value
         FROM ft JOIN arms a ON ft.account_id = a.account_id,
         LATERAL (VALUES ('dpd', CAST(ft.dpd AS DOUBLE)), ('outstanding_amount', CAST(ft.outstanding_amount AS DOUBLE)),
                         ('call_count', CAST(ft.call_count AS DOUBLE)),
                         ('successful_amount', CAST(ft.successful_amount AS DOUBLE))) v(covariate, value)),
bal AS (SELECT covariate,
               (AVG(value) FILTER (WHERE arm = 'TREATMENT') - AVG(value) FILTER (WHERE arm = 'CONTROL'))
               / NULLIF(SQRT((VAR_SAMP(value) FILTER (WHERE arm = 'TREATMENT')
                              + VAR_SAMP(value) FILTER (WHERE arm = 'CONTROL')) / 2.0), 0) AS smd
        FROM long GROUP BY covariate),
per AS (SELECT account_id,
               SUM(amount) FILTER (WHERE event_at >= TIMESTAMP '2026-01-01' AND event_at < TIMESTAMP '2026-03-01') AS pre,
               SUM(amount) FILTER (WHERE event_at >= TIMESTAMP '2026-03-01' AND event_at < TIMESTAMP '2026-09-01') AS post
        FROM gp WHERE is_valid_recovery = 1 GROUP BY account_id),
o AS (SELECT a.account_id, a.arm, COALESCE(CAST(p.pre AS DOUBLE), 0) / 2.0 AS pre_o,
             COALESCE(CAST(p.post AS DOUBLE), 0) / 6.0 AS post_o
      FROM arms a LEFT JOIN per p ON a.account_id = p.account_id),
by_arm AS (SELECT arm, AVG(pre_o) AS pre_mean, AVG(post_o) - AVG(pre_o) AS change FROM o GROUP BY arm),
did AS (SELECT MAX(change) FILTER (WHERE arm = 'TREATMENT') - MAX(change) FILTER (WHERE arm = 'CONTROL') AS v,
               ABS(MAX(pre_mean) FILTER (WHERE arm = 'CONTROL')) AS control_pre
        FROM by_arm),
units AS (SELECT s.account_id, a.arm,
                 COALESCE(s.risk_segment, '~') || '|' || COALESCE(s.loan_type, '~') || '|' ||
                 CAST(CASE WHEN s.dpd IS NULL THEN -1 WHEN s.dpd < 1 THEN 0 WHEN s.dpd < 31 THEN 1 WHEN s.dpd < 61 THEN 2
                           WHEN s.dpd < 91 THEN 3 WHEN s.dpd < 181 THEN 4 ELSE 5 END AS VARCHAR) || '|' ||
                 CAST(CASE WHEN s.outstanding_amount IS NULL THEN -1 WHEN s.outstanding_amount < 25000 THEN 0
                           WHEN s.outstanding_amount < 50000 THEN 1 WHEN s.outstanding_amount < 100000 THEN 2
                           WHEN s.outstanding_amount < 250000 THEN 3 WHEN s.outstanding_amount < 500000 THEN 4
                           ELSE 5 END AS VARCHAR) AS stratum
          FROM spine s JOIN arms a ON s.account_id = a.account_id),
strata AS (SELECT stratum, COUNT(*) FILTER (WHERE arm = 'TREATMENT') AS n_t, COUNT(*) FILTER (WHERE arm = 'CONTROL') AS n_c
           FROM units GROUP BY stratum),
tot AS (SELECT SUM(n_t) AS mt, SUM(n_c) AS mc FROM strata WHERE n_t > 0 AND n_c > 0),
m AS (SELECT u.account_id, u.arm, s.n_t > 0 AND s.n_c > 0 AS matched,
             CASE WHEN NOT (s.n_t > 0 AND s.n_c > 0) THEN 0.0 WHEN u.arm = 'TREATMENT' THEN 1.0
                  ELSE (CAST(s.n_t AS DOUBLE) / s.n_c) * (CAST(tot.mc AS DOUBLE) / tot.mt) END AS w
      FROM units u JOIN strata s ON u.stratum = s.stratum, tot),
wd AS (SELECT o.arm, SUM(o.pre_o * m.w) / SUM(m.w) AS pre_m, SUM(o.post_o * m.w) / SUM(m.w) AS post_m
       FROM o JOIN m ON o.account_id = m.account_id WHERE m.matched GROUP BY o.arm),
mdid AS (SELECT (MAX(post_m) FILTER (WHERE arm = 'TREATMENT') - MAX(pre_m) FILTER (WHERE arm = 'TREATMENT'))
                - (MAX(post_m) FILTER (WHERE arm = 'CONTROL') - MAX(pre_m) FILTER (WHERE arm = 'CONTROL')) AS v
         FROM wd),
sizes AS (SELECT arm, COUNT(*) AS n FROM arms GROUP BY arm),
pm AS (SELECT a.arm, CAST(date_trunc('month', g.event_at) AS DATE) AS month, SUM(g.amount) AS rec
       FROM gp g JOIN arms a ON g.account_id = a.account_id
       WHERE g.is_valid_recovery = 1 AND CAST(date_trunc('month', g.event_at) AS DATE) IN (DATE '2026-01-01', DATE '2026-02-01')
       GROUP BY 1, 2),
series AS (SELECT s.arm, CAST(mo.month = DATE '2026-02-01' AS INTEGER) * 1.0 AS x,
                  COALESCE(CAST(pm.rec AS DOUBLE), 0) / s.n AS y
           FROM sizes s CROSS JOIN (VALUES (DATE '2026-01-01'), (DATE '2026-02-01')) mo(month)
           LEFT JOIN pm ON pm.arm = s.arm AND pm.month = mo.month),
trend AS (SELECT MAX(sl) FILTER (WHERE arm = 'TREATMENT') - MAX(sl) FILTER (WHERE arm = 'CONTROL') AS v
          FROM (SELECT arm, REGR_SLOPE(y, x) AS sl FROM series GROUP BY arm)),
checks AS (
  SELECT 'max_abs_smd' AS "check", (SELECT MAX(ABS(smd)) FROM bal) AS value, 0.1 AS threshold
  UNION ALL SELECT 'matched_share', (SELECT CAST(COUNT(*) FILTER (WHERE matched) AS DOUBLE) / COUNT(*) FROM m), 0.5
  UNION ALL SELECT 'did_per_account_month', (SELECT v FROM did), 0.0
  UNION ALL SELECT 'matched_did', (SELECT v FROM mdid), 0.0
  UNION ALL SELECT 'pre_trend_slope_gap', (SELECT v FROM trend), (SELECT control_pre * 0.1 FROM did)),
judged AS (SELECT "check", CAST(value AS DOUBLE) AS value, CAST(threshold AS DOUBLE) AS threshold,
                  CASE "check" WHEN 'max_abs_smd' THEN value <= threshold
                               WHEN 'matched_share' THEN value >= threshold
                               WHEN 'pre_trend_slope_gap' THEN ABS(value) <= threshold
                               ELSE value > threshold END AS passed
           FROM checks)
SELECT * FROM judged
UNION ALL
SELECT 'decision', NULL, NULL, BOOL_AND(COALESCE(passed, FALSE)) FROM judged
