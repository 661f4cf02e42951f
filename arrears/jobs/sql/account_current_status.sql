-- Status of each account known at 2026-08-31 23:59:59: latest event, then latest recording,
-- then the alphabetically first status.
SELECT account_id, status, event_at, recorded_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY account_id
                               ORDER BY event_at DESC, recorded_at DESC, status ASC) AS rn
  FROM account_status_history
  WHERE recorded_at <= TIMESTAMP '2026-08-31 23:59:59' AND event_at IS NOT NULL
    AND status IS NOT NULL AND account_id IS NOT NULL)
WHERE rn = 1
