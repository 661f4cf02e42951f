-- Shared fragment: per-entity raw and golden figures of the scripted rules as CTE "gc".
/*golden_payments*/,
gb AS (SELECT borrower_id,
              CAST(GREATEST(COUNT(DISTINCT name), COUNT(DISTINCT phone), COUNT(DISTINCT email),
                            COUNT(DISTINCT city), COUNT(DISTINCT state)) > 1 AS INTEGER) AS f
       FROM (SELECT DISTINCT * FROM borrowers) WHERE borrower_id IS NOT NULL GROUP BY borrower_id),
ga AS (SELECT agent_id,
              CAST(GREATEST(COUNT(DISTINCT employee_code), COUNT(DISTINCT agent_name), COUNT(DISTINCT vendor_id),
                            COUNT(DISTINCT team), COUNT(DISTINCT status), COUNT(DISTINCT joined_at)) > 1 AS INTEGER) AS f
       FROM agents WHERE agent_id IS NOT NULL GROUP BY agent_id),
dc AS (SELECT DISTINCT * FROM calls),
gc AS (
  SELECT 'borrowers' AS dataset, (SELECT COUNT(*) FROM borrowers) AS raw_rows, (SELECT COUNT(*) FROM gb) AS golden_rows,
         (SELECT COUNT(*) FROM borrowers) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM borrowers)) AS dup_removed,
         (SELECT COUNT(*) FROM gb WHERE f = 1) AS conflicting,
         (SELECT COUNT(*) FROM borrowers WHERE borrower_id IS NULL) AS null_keys
  UNION ALL
  SELECT 'accounts', (SELECT COUNT(*) FROM accounts), (SELECT COUNT(*) FROM accounts), 0, 0,
         (SELECT COUNT(*) FROM accounts WHERE account_id IS NULL)
  UNION ALL
  SELECT 'agents', (SELECT COUNT(*) FROM agents), (SELECT COUNT(*) FROM ga), 0,
         (SELECT COUNT(*) FROM ga WHERE f = 1), (SELECT COUNT(*) FROM agents WHERE agent_id IS NULL)
  UNION ALL
  SELECT 'calls', (SELECT COUNT(*) FROM calls), (SELECT COUNT(*) FROM dc),
         (SELECT COUNT(*) FROM calls) - (SELECT COUNT(*) FROM dc),
         (SELECT COUNT(*) FROM (SELECT call_id FROM dc WHERE call_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)),
         (SELECT COUNT(*) FROM calls WHERE call_id IS NULL)
  UNION ALL
  SELECT 'payments', (SELECT COUNT(*) FROM payments), (SELECT COUNT(*) FROM gp),
         (SELECT COUNT(*) FROM payments) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM payments)),
         (SELECT COUNT(*) FROM gp WHERE payment_id_conflict_flag = 1),
         (SELECT COUNT(*) FROM payments WHERE payment_id IS NULL))
