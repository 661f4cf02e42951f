-- Rows, distinct and null ids, exact duplicates and ids with several distinct rows per entity.
WITH b AS (SELECT DISTINCT * FROM borrowers), a AS (SELECT DISTINCT * FROM accounts),
     g AS (SELECT DISTINCT * FROM agents), c AS (SELECT DISTINCT * FROM calls),
     p AS (SELECT DISTINCT * FROM payments)
SELECT 'borrowers' AS table_name, (SELECT COUNT(*) FROM borrowers) AS rows,
       (SELECT COUNT(DISTINCT borrower_id) FROM borrowers) AS distinct_ids,
       (SELECT COUNT(*) FILTER (WHERE borrower_id IS NULL) FROM borrowers) AS null_ids,
       (SELECT COUNT(*) FROM borrowers) - (SELECT COUNT(*) FROM b) AS exact_duplicate_rows,
       (SELECT COUNT(*) FROM (SELECT borrower_id FROM b WHERE borrower_id IS NOT NULL
                              GROUP BY 1 HAVING COUNT(*) > 1)) AS conflicting_ids,
       CAST(NULL AS BIGINT) AS missing_agent_rows
UNION ALL SELECT 'accounts', (SELECT COUNT(*) FROM accounts), (SELECT COUNT(DISTINCT account_id) FROM accounts),
       (SELECT COUNT(*) FILTER (WHERE account_id IS NULL) FROM accounts),
       (SELECT COUNT(*) FROM accounts) - (SELECT COUNT(*) FROM a),
       (SELECT COUNT(*) FROM (SELECT account_id FROM a WHERE account_id IS NOT NULL
                              GROUP BY 1 HAVING COUNT(*) > 1)), NULL
UNION ALL SELECT 'agents', (SELECT COUNT(*) FROM agents), (SELECT COUNT(DISTINCT agent_id) FROM agents),
       (SELECT COUNT(*) FILTER (WHERE agent_id IS NULL) FROM agents),
       (SELECT COUNT(*) FROM agents) - (SELECT COUNT(*) FROM g),
       (SELECT COUNT(*) FROM (SELECT agent_id FROM g WHERE agent_id IS NOT NULL
                              GROUP BY 1 HAVING COUNT(*) > 1)), NULL
UNION ALL SELECT 'calls', (SELECT COUNT(*) FROM calls), (SELECT COUNT(DISTINCT call_id) FROM calls),
       (SELECT COUNT(*) FILTER (WHERE call_id IS NULL) FROM calls),
       (SELECT COUNT(*) FROM calls) - (SELECT COUNT(*) FROM c),
       (SELECT COUNT(*) FROM (SELECT call_id FROM c WHERE call_id IS NOT NULL
                              GROUP BY 1 HAVING COUNT(*) > 1)),
       (SELECT COUNT(*) FILTER (WHERE agent_id IS NULL) FROM calls)
UNION ALL SELECT 'payments', (SELECT COUNT(*) FROM payments), (SELECT COUNT(DISTINCT payment_id) FROM payments),
       (SELECT COUNT(*) FILTER (WHERE payment_id IS NULL) FROM payments),
       (SELECT COUNT(*) FROM payments) - (SELECT COUNT(*) FROM p),
       (SELECT COUNT(*) FROM (SELECT payment_id FROM p WHERE payment_id IS NOT NULL
                              GROUP BY 1 HAVING COUNT(*) > 1)), NULL
