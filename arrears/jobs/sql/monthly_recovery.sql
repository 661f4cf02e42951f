-- Successful golden recovery per month, gap-free, with month-on-month change.
WITH /*golden_payments*/,
per AS (SELECT CAST(date_trunc('month', event_at) AS DATE) AS month, SUM(amount) AS recovery,
               COUNT(*) AS payments, COUNT(DISTINCT account_id) AS paying_accounts
        FROM gp WHERE is_valid_recovery = 1 AND event_at IS NOT NULL GROUP BY 1),
months AS (SELECT CAST(m AS DATE) AS month
           FROM (SELECT MIN(month) AS lo, MAX(month) AS hi FROM per),
                range(lo, hi + INTERVAL 1 MONTH, INTERVAL 1 MONTH) t(m)),
filled AS (SELECT months.month, CAST(COALESCE(recovery, 0) AS DECIMAL(28, 2)) AS recovery,
                  CAST(COALESCE(payments, 0) AS BIGINT) AS payments,
                  CAST(COALESCE(paying_accounts, 0) AS BIGINT) AS paying_accounts
           FROM months LEFT JOIN per ON months.month = per.month)
SELECT *, CAST(recovery - LAG(recovery) OVER (ORDER BY month) AS DOUBLE) * 100.0
          / NULLIF(CAST(LAG(recovery) OVER (ORDER BY month) AS DOUBLE), 0) AS recovery_change_pct
FROM filled
