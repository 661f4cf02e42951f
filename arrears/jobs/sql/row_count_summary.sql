-- Row count of each clean (SQL golden) entity.
SELECT 'borrowers' AS entity, CAST(COUNT(DISTINCT borrower_id) AS BIGINT) AS golden_rows FROM borrowers
UNION ALL SELECT 'accounts', CAST(COUNT(*) AS BIGINT) FROM accounts
UNION ALL SELECT 'agents', CAST(COUNT(DISTINCT agent_id) AS BIGINT) FROM agents
UNION ALL SELECT 'calls', CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT * FROM calls)
UNION ALL SELECT 'payments', CAST(COUNT(DISTINCT payment_id) AS BIGINT) FROM payments
