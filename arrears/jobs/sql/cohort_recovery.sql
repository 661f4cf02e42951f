-- Recovery per account by opening-month cohort and payment month.
WITH /*golden_payments*/,
acc AS (SELECT account_id, CAST(date_trunc('month', MIN(opened_at)) AS DATE) AS cohort_month
        FROM accounts WHERE account_id IS NOT NULL GROUP BY account_id),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_accounts FROM acc GROUP BY 1),
paid AS (SELECT a.cohort_month, CAST(date_trunc('month', g.event_at) AS DATE) AS payment_month,
                COUNT(DISTINCT g.account_id) AS paying_accounts, SUM(g.amount) AS recovery
         FROM gp g JOIN acc a ON g.account_id = a.account_id
         WHERE g.is_valid_recovery = 1 GROUP BY 1, 2)
SELECT p.cohort_month, p.payment_month, CAST(s.cohort_accounts AS BIGINT) AS cohort_accounts,
       CAST(p.paying_accounts AS BIGINT) AS paying_accounts, CAST(p.recovery AS DECIMAL(28, 2)) AS recovery,
       CAST(p.recovery AS DOUBLE) / NULLIF(s.cohort_accounts, 0) AS recovery_per_account
FROM paid p LEFT JOIN sizes s ON p.cohort_month = s.cohort_month
