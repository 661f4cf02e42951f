-- Latest-touch (30 days) payments, recovery and value share per payment month and channel.
WITH /*golden_payments*/, /*golden_calls*/, /*touches*/, /*latest_touch*/,
per AS (SELECT CAST(date_trunc('month', pay_at) AS DATE) AS month, channel, COUNT(*) AS payments,
               SUM(amount) AS recovery FROM attributed GROUP BY 1, 2)
SELECT month, channel, CAST(payments AS BIGINT) AS payments, CAST(recovery AS DECIMAL(28, 2)) AS recovery,
       ROUND(CAST(recovery AS DOUBLE) * 100.0 / CAST(SUM(recovery) OVER (PARTITION BY month) AS DOUBLE), 2) AS share_pct
FROM per
