-- Payments, recovery and value share per latest-touch channel, and touch coverage.
WITH /*golden_payments*/, /*golden_calls*/, /*touches*/, /*latest_touch*/,
per AS (SELECT channel, COUNT(*) AS payments, SUM(amount) AS recovery FROM attributed GROUP BY channel),
tot AS (SELECT SUM(amount) AS total, COUNT(*) AS n,
               COUNT(*) FILTER (WHERE channel <> 'NO_PRIOR_INTERACTION') AS touched FROM attributed)
SELECT channel, CAST(payments AS BIGINT) AS payments, CAST(recovery AS DECIMAL(28, 2)) AS recovery,
       ROUND(CAST(recovery AS DOUBLE) * 100.0 / CAST(total AS DOUBLE), 2) AS share_pct,
       ROUND(CAST(touched AS DOUBLE) * 100.0 / n, 2) AS coverage_pct
FROM per, tot
