-- Value frequencies and shares of the categorical fields behind the mix checks.
WITH v AS (
  SELECT 'accounts' AS table_name, 'risk_segment' AS column_name, risk_segment AS value
    FROM accounts WHERE risk_segment IS NOT NULL
  UNION ALL SELECT 'accounts', 'loan_type', loan_type FROM accounts WHERE loan_type IS NOT NULL
  UNION ALL SELECT 'calls', 'timezone', timezone FROM calls
  UNION ALL SELECT 'account_status_history', 'status', status FROM account_status_history
    WHERE status IS NOT NULL
  UNION ALL SELECT 'promises_to_pay', 'status', status FROM promises_to_pay WHERE status IS NOT NULL),
c AS (SELECT table_name, column_name, value, COUNT(*) AS rows FROM v GROUP BY ALL)
SELECT table_name, column_name, value, CAST(rows AS BIGINT) AS rows,
       ROUND(rows * 100.0 / SUM(rows) OVER (PARTITION BY table_name, column_name), 2) AS share_pct
FROM c
