-- Uplift scenarios of 2%, 5% and 10% against a 10 crore cost on golden recovery.
WITH /*golden_payments*/,
b AS (SELECT CAST(COALESCE(SUM(amount) FILTER (WHERE is_valid_recovery = 1), 0) AS DOUBLE) AS base FROM gp),
u AS (SELECT * FROM (VALUES (0.02), (0.05), (0.10)) v(u))
SELECT CAST(u.u AS DOUBLE) * 100.0 AS uplift_pct, b.base, b.base * CAST(u.u AS DOUBLE) AS incremental,
       b.base * CAST(u.u AS DOUBLE) - 100000000.0 AS net,
       (b.base * CAST(u.u AS DOUBLE) - 100000000.0) * 100.0 / 100000000.0 AS roi_pct,
       100000000.0 * 100.0 / NULLIF(b.base, 0) AS break_even_pct
FROM b, u
