-- Daily row counts per event source over 2026-01-01..2026-08-31, with empty-day and change flags.
WITH days AS (SELECT CAST(d AS DATE) AS day
              FROM range(DATE '2026-01-01', DATE '2026-09-01', INTERVAL 1 DAY) t(d)),
     src AS (SELECT 'calls' AS table_name, CAST(event_at AS DATE) AS day FROM calls
             UNION ALL SELECT 'payments', CAST(event_at AS DATE) FROM payments
             UNION ALL SELECT 'call_attempts', CAST(attempted_at AS DATE) FROM call_attempts
             UNION ALL SELECT 'message_events', CAST(event_at AS DATE) FROM message_events),
     names AS (SELECT * FROM (VALUES ('calls'), ('payments'), ('call_attempts'), ('message_events')) v(table_name)),
     counts AS (SELECT table_name, day, COUNT(*) AS n FROM src GROUP BY ALL),
     daily AS (SELECT names.table_name, days.day, CAST(COALESCE(counts.n, 0) AS BIGINT) AS rows
               FROM names CROSS JOIN days
               LEFT JOIN counts ON counts.table_name = names.table_name AND counts.day = days.day),
     lagged AS (SELECT *, LAG(rows) OVER (PARTITION BY table_name ORDER BY day) AS prev_rows FROM daily)
SELECT table_name, day, rows, prev_rows, rows = 0 AS empty_flag,
       COALESCE(prev_rows > 0 AND ABS(rows - prev_rows) * 1.0 / prev_rows > 0.5, FALSE) AS change_flag
FROM lagged
