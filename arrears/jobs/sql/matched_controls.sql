-- Coarsened exact matching of the pilot arms on risk segment, loan type, DPD band and
-- outstanding band, with control weights that mirror the treated mix.
WITH raw_a AS (SELECT *, row_number() OVER () AS srn FROM accounts),
spine AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY account_id
                                                      ORDER BY outstanding_amount DESC NULLS LAST, srn) AS rk
                         FROM raw_a WHERE account_id IS NOT NULL) WHERE rk = 1),
arms AS (SELECT account_id, MIN(pilot_arm) AS arm FROM daily_targeting WHERE pilot_arm IS NOT NULL
         GROUP BY account_id HAVING MIN(pilot_arm) = MAX(pilot_arm)),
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
tot AS (SELECT SUM(n_t) AS mt, SUM(n_c) AS mc FROM strata WHERE n_t > 0 AND n_c > 0)
SELECT u.account_id, u.arm, u.stratum, CAST(s.n_t AS BIGINT) AS n_t, CAST(s.n_c AS BIGINT) AS n_c,
       s.n_t > 0 AND s.n_c > 0 AS matched,
       CAST(CASE WHEN NOT (s.n_t > 0 AND s.n_c > 0) THEN 0.0 WHEN u.arm = 'TREATMENT' THEN 1.0
                 ELSE (CAST(s.n_t AS DOUBLE) / s.n_c) * (CAST(tot.mc AS DOUBLE) / tot.mt) END AS DOUBLE) AS weight
FROM units u JOIN strata s ON u.stratum = s.stratum, tot
