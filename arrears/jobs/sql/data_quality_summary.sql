-- Rows after cleaning and flagged rows per clean table.
WITH per_borrower AS (SELECT borrower_id, COUNT(*) AS n FROM borrowers
                      WHERE borrower_id IS NOT NULL GROUP BY borrower_id),
     acc AS (SELECT a.borrower_id IS NULL OR b.borrower_id IS NULL AS flagged
             FROM accounts a LEFT JOIN per_borrower b ON a.borrower_id = b.borrower_id),
     cc AS (SELECT DISTINCT * FROM calls)
SELECT 'borrowers' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_after_cleaning,
       CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS flagged_rows FROM per_borrower
UNION ALL SELECT 'accounts', COUNT(*), COUNT(*) FILTER (WHERE flagged) FROM acc
UNION ALL SELECT 'agents', COUNT(DISTINCT agent_id), 0 FROM agents
UNION ALL SELECT 'calls', COUNT(*), COUNT(*) FILTER (WHERE agent_id IS NULL) FROM cc
UNION ALL SELECT 'payments', COUNT(DISTINCT payment_id), 0 FROM payments
