-- Rows, accounts, and accounts with several events or several statuses.
WITH per AS (SELECT account_id, COUNT(*) AS n, COUNT(DISTINCT status) AS s
             FROM account_status_history GROUP BY account_id)
SELECT CAST(SUM(n) AS BIGINT) AS history_rows,
       CAST(COUNT(*) FILTER (WHERE account_id IS NOT NULL) AS BIGINT) AS accounts,
       CAST(COUNT(*) FILTER (WHERE account_id IS NOT NULL AND n > 1) AS BIGINT) AS accounts_multi_event,
       CAST(COUNT(*) FILTER (WHERE account_id IS NOT NULL AND s > 1) AS BIGINT) AS accounts_multi_status
FROM per
