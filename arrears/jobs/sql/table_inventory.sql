-- Rows, columns and exact duplicate rows of every raw source.
SELECT 'borrowers' AS table_name, (SELECT COUNT(*) FROM borrowers) AS row_count, 8 AS column_count,
       (SELECT COUNT(*) FROM borrowers) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM borrowers)) AS exact_duplicate_rows
UNION ALL SELECT 'accounts', (SELECT COUNT(*) FROM accounts), 11,
       (SELECT COUNT(*) FROM accounts) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM accounts))
UNION ALL SELECT 'agents', (SELECT COUNT(*) FROM agents), 8,
       (SELECT COUNT(*) FROM agents) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM agents))
UNION ALL SELECT 'calls', (SELECT COUNT(*) FROM calls), 12,
       (SELECT COUNT(*) FROM calls) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM calls))
UNION ALL SELECT 'call_attempts', (SELECT COUNT(*) FROM call_attempts), 6,
       (SELECT COUNT(*) FROM call_attempts) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM call_attempts))
UNION ALL SELECT 'payments', (SELECT COUNT(*) FROM payments), 10,
       (SELECT COUNT(*) FROM payments) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM payments))
UNION ALL SELECT 'promises_to_pay', (SELECT COUNT(*) FROM promises_to_pay), 8,
       (SELECT COUNT(*) FROM promises_to_pay) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM promises_to_pay))
UNION ALL SELECT 'agent_sessions', (SELECT COUNT(*) FROM agent_sessions), 4,
       (SELECT COUNT(*) FROM agent_sessions) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM agent_sessions))
UNION ALL SELECT 'account_status_history', (SELECT COUNT(*) FROM account_status_history), 4,
       (SELECT COUNT(*) FROM account_status_history)
       - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM account_status_history))
UNION ALL SELECT 'message_events', (SELECT COUNT(*) FROM message_events), 7,
       (SELECT COUNT(*) FROM message_events) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM message_events))
UNION ALL SELECT 'field_visits', (SELECT COUNT(*) FROM field_visits), 7,
       (SELECT COUNT(*) FROM field_visits) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM field_visits))
UNION ALL SELECT 'daily_targeting', (SELECT COUNT(*) FROM daily_targeting), 5,
       (SELECT COUNT(*) FROM daily_targeting) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM daily_targeting))
