-- Time span and missing event times; signed recording lag of the status history in hours.
SELECT 'calls' AS table_name, MIN(event_at) AS min_event_at, MAX(event_at) AS max_event_at,
       CAST(COUNT(*) FILTER (WHERE event_at IS NULL) AS BIGINT) AS missing_event_at,
       CAST(NULL AS DOUBLE) AS min_lag_hours, CAST(NULL AS DOUBLE) AS max_lag_hours,
       CAST(NULL AS DOUBLE) AS mean_lag_hours, CAST(NULL AS DOUBLE) AS median_lag_hours
FROM calls
UNION ALL
SELECT 'payments', MIN(event_at), MAX(event_at), COUNT(*) FILTER (WHERE event_at IS NULL),
       NULL, NULL, NULL, NULL
FROM payments
UNION ALL
SELECT 'account_status_history', MIN(event_at), MAX(event_at), COUNT(*) FILTER (WHERE event_at IS NULL),
       MIN(lag), MAX(lag), AVG(lag), MEDIAN(lag)
FROM (SELECT event_at,
             CAST(epoch_us(recorded_at) - epoch_us(event_at) AS DOUBLE) / 3600000000.0 AS lag
      FROM account_status_history)
