-- Population accounts ever and never called or attempted.
WITH pop AS (SELECT DISTINCT account_id FROM accounts WHERE account_id IS NOT NULL),
     c AS (SELECT DISTINCT account_id FROM calls),
     t AS (SELECT DISTINCT account_id FROM call_attempts)
SELECT CAST(COUNT(*) AS BIGINT) AS total_accounts,
       CAST(COUNT(c.account_id) AS BIGINT) AS ever_called,
       CAST(COUNT(*) - COUNT(c.account_id) AS BIGINT) AS never_called,
       CAST(COUNT(t.account_id) AS BIGINT) AS ever_attempted,
       CAST(COUNT(*) - COUNT(t.account_id) AS BIGINT) AS never_attempted
FROM pop LEFT JOIN c ON pop.account_id = c.account_id LEFT JOIN t ON pop.account_id = t.account_id
