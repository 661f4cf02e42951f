-- Touches and distinct accounts reached per channel and month. This states the exact count;
-- the job recounts exactly wherever the estimate is small (as for every group at sf0.01) and
-- is otherwise within the sketch's error.
WITH t AS (SELECT 'CALL' AS channel, event_at AS touch_at, account_id FROM calls
           UNION ALL SELECT 'ATTEMPT', attempted_at, account_id FROM call_attempts
           UNION ALL SELECT channel, event_at, account_id FROM message_events
           UNION ALL SELECT 'FIELD_VISIT', visited_at, account_id FROM field_visits WHERE visited_at IS NOT NULL)
SELECT channel, CAST(date_trunc('month', touch_at) AS DATE) AS month, CAST(COUNT(*) AS BIGINT) AS touches,
       CAST(COUNT(DISTINCT account_id) AS BIGINT) AS accounts_reached
FROM t GROUP BY 1, 2
