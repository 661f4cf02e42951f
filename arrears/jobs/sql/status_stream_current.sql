-- After all recordings have streamed in: each account's latest event (then latest recording,
-- then the alphabetically first status).
SELECT account_id, status, event_at, recorded_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY account_id ORDER BY event_at DESC, recorded_at DESC, status ASC) AS rk
  FROM account_status_history
  WHERE event_at IS NOT NULL AND status IS NOT NULL AND account_id IS NOT NULL)
WHERE rk = 1
