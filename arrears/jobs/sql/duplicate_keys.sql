-- Non-null keys found on more than one raw row.
SELECT 'borrowers' AS table_name, borrower_id AS key_value, CAST(COUNT(*) AS BIGINT) AS row_count
  FROM borrowers WHERE borrower_id IS NOT NULL GROUP BY borrower_id HAVING COUNT(*) > 1
UNION ALL SELECT 'accounts', account_id, COUNT(*) FROM accounts WHERE account_id IS NOT NULL
  GROUP BY account_id HAVING COUNT(*) > 1
UNION ALL SELECT 'agents', agent_id, COUNT(*) FROM agents WHERE agent_id IS NOT NULL
  GROUP BY agent_id HAVING COUNT(*) > 1
UNION ALL SELECT 'calls', call_id, COUNT(*) FROM calls WHERE call_id IS NOT NULL
  GROUP BY call_id HAVING COUNT(*) > 1
UNION ALL SELECT 'payments', payment_id, COUNT(*) FROM payments WHERE payment_id IS NOT NULL
  GROUP BY payment_id HAVING COUNT(*) > 1
