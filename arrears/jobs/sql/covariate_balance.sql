-- Pre-pilot standardised mean differences of four covariates (feature table at 2026-03-01).
WITH as_of_time AS (SELECT TIMESTAMP '2026-03-01 00:00:00' AS ts),
/*feature_table*/,
arms AS (SELECT account_id, MIN(pilot_arm) AS arm FROM daily_targeting WHERE pilot_arm IS NOT NULL
         GROUP BY account_id HAVING MIN(pilot_arm) = MAX(pilot_arm)),
long AS (SELECT a.arm, v.covariate, v.value
         FROM ft JOIN arms a ON ft.account_id = a.account_id,
         LATERAL (VALUES ('dpd', CAST(ft.dpd AS DOUBLE)), ('outstanding_amount', CAST(ft.outstanding_amount AS DOUBLE)),
                         ('call_count', CAST(ft.call_count AS DOUBLE)),
                         ('successful_amount', CAST(ft.successful_amount AS DOUBLE))) v(covariate, value)),
s AS (SELECT covariate,
             COUNT(value) FILTER (WHERE arm = 'TREATMENT') AS nt, COUNT(value) FILTER (WHERE arm = 'CONTROL') AS nc,
             AVG(value) FILTER (WHERE arm = 'TREATMENT') AS mt, AVG(value) FILTER (WHERE arm = 'CONTROL') AS mc,
             VAR_SAMP(value) FILTER (WHERE arm = 'TREATMENT') AS vt, VAR_SAMP(value) FILTER (WHERE arm = 'CONTROL') AS vc
      FROM long GROUP BY covariate)
SELECT covariate, CAST(nt AS BIGINT) AS n_treatment, CAST(nc AS BIGINT) AS n_control, mt AS mean_treatment,
       mc AS mean_control, (mt - mc) / NULLIF(SQRT((vt + vc) / 2.0), 0) AS smd
FROM s
