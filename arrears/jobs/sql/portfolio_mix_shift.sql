-- Risk-segment shares of the eligible portfolio per month, January to August 2026.
WITH acc AS (SELECT account_id, MIN(opened_at) AS opened_at, MIN(risk_segment) AS risk_segment
             FROM accounts WHERE account_id IS NOT NULL GROUP BY account_id),
months AS (SELECT CAST(m AS DATE) AS month
           FROM range(DATE '2026-01-01', DATE '2026-09-01', INTERVAL 1 MONTH) t(m)),
per AS (SELECT months.month, acc.risk_segment, COUNT(*) AS accounts
        FROM months JOIN acc ON acc.opened_at < months.month + INTERVAL 1 MONTH
        GROUP BY ALL),
shares AS (SELECT month, risk_segment, accounts,
                  accounts * 100.0 / SUM(accounts) OVER (PARTITION BY month) AS share_pct FROM per)
SELECT month, risk_segment, CAST(accounts AS BIGINT) AS accounts, CAST(share_pct AS DOUBLE) AS share_pct,
       CAST(share_pct - LAG(share_pct) OVER (PARTITION BY risk_segment ORDER BY month) AS DOUBLE)
         AS share_change_pp
FROM shares
