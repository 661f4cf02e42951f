-- Calls without whole-row repeats (NULLs compare equal in DISTINCT).
SELECT DISTINCT call_id, account_id, borrower_id, event_at, agent_id, campaign_id, direction,
       vendor_id, call_status, duration_sec, timezone, ingested_at
FROM calls
