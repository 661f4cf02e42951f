-- Data-contract violation counts per table and check over raw rows.
WITH b AS (SELECT DISTINCT borrower_id AS k FROM borrowers WHERE borrower_id IS NOT NULL),
     a AS (SELECT DISTINCT account_id AS k FROM accounts WHERE account_id IS NOT NULL),
     g AS (SELECT DISTINCT agent_id AS k FROM agents WHERE agent_id IS NOT NULL),
     dup AS (
       SELECT 'borrowers' AS t, COALESCE(SUM(n) FILTER (WHERE n > 1), 0) AS v
         FROM (SELECT COUNT(*) AS n FROM borrowers WHERE borrower_id IS NOT NULL GROUP BY borrower_id)
       UNION ALL SELECT 'accounts', COALESCE(SUM(n) FILTER (WHERE n > 1), 0)
         FROM (SELECT COUNT(*) AS n FROM accounts WHERE account_id IS NOT NULL GROUP BY account_id)
       UNION ALL SELECT 'agents', COALESCE(SUM(n) FILTER (WHERE n > 1), 0)
         FROM (SELECT COUNT(*) AS n FROM agents WHERE agent_id IS NOT NULL GROUP BY agent_id)
       UNION ALL SELECT 'calls', COALESCE(SUM(n) FILTER (WHERE n > 1), 0)
         FROM (SELECT COUNT(*) AS n FROM calls WHERE call_id IS NOT NULL GROUP BY call_id)
       UNION ALL SELECT 'payments', COALESCE(SUM(n) FILTER (WHERE n > 1), 0)
         FROM (SELECT COUNT(*) AS n FROM payments WHERE payment_id IS NOT NULL GROUP BY payment_id)),
     checks AS (
       SELECT 'borrowers' AS table_name, 'null_key' AS check_name,
              COUNT(*) FILTER (WHERE borrower_id IS NULL) AS violations FROM borrowers
       UNION ALL SELECT 'accounts', 'null_key', COUNT(*) FILTER (WHERE account_id IS NULL) FROM accounts
       UNION ALL SELECT 'agents', 'null_key', COUNT(*) FILTER (WHERE agent_id IS NULL) FROM agents
       UNION ALL SELECT 'calls', 'null_key', COUNT(*) FILTER (WHERE call_id IS NULL) FROM calls
       UNION ALL SELECT 'payments', 'null_key', COUNT(*) FILTER (WHERE payment_id IS NULL) FROM payments
       UNION ALL SELECT t, 'duplicate_key', v FROM dup
       UNION ALL SELECT 'accounts', 'orphan_key', COUNT(*) FILTER (WHERE x.borrower_id IS NOT NULL AND b.k IS NULL)
         FROM accounts x LEFT JOIN b ON x.borrower_id = b.k
       UNION ALL SELECT 'payments', 'orphan_key', COUNT(*) FILTER (WHERE x.account_id IS NOT NULL AND a.k IS NULL)
         FROM payments x LEFT JOIN a ON x.account_id = a.k
       UNION ALL SELECT 'calls', 'orphan_key',
              COUNT(*) FILTER (WHERE (x.account_id IS NOT NULL AND a.k IS NULL)
                               OR (x.agent_id IS NOT NULL AND g.k IS NULL))
         FROM calls x LEFT JOIN a ON x.account_id = a.k LEFT JOIN g ON x.agent_id = g.k
       UNION ALL SELECT 'calls', 'missing_event_at', COUNT(*) FILTER (WHERE event_at IS NULL) FROM calls
       UNION ALL SELECT 'payments', 'missing_event_at', COUNT(*) FILTER (WHERE event_at IS NULL) FROM payments
       UNION ALL SELECT 'calls', 'future_event_at',
              COUNT(*) FILTER (WHERE event_at > TIMESTAMP '2026-09-01 00:00:00') FROM calls
       UNION ALL SELECT 'payments', 'future_event_at',
              COUNT(*) FILTER (WHERE event_at > TIMESTAMP '2026-09-01 00:00:00') FROM payments
       UNION ALL SELECT 'payments', 'bad_status',
              COUNT(*) FILTER (WHERE payment_status IS NULL
                               OR payment_status NOT IN ('SUCCESS', 'FAILED', 'PENDING', 'REVERSED'))
         FROM payments
       UNION ALL SELECT 'calls', 'bad_status',
              COUNT(*) FILTER (WHERE call_status IS NULL OR call_status NOT IN
                               ('ANSWERED', 'NO_ANSWER', 'BUSY', 'SWITCHED_OFF', 'FAILED', 'VOICEMAIL'))
         FROM calls
       UNION ALL SELECT 'payments', 'nonpositive_amount',
              COUNT(*) FILTER (WHERE amount IS NULL OR amount <= 0) FROM payments)
SELECT table_name, check_name, CAST(violations AS BIGINT) AS violations FROM checks
