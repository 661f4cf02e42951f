-- Shared fragment: the interaction timeline as CTE "touches" (needs "gcalls").
touches AS (
  SELECT account_id, 'CALL' AS channel, event_at_utc AS touch_at, call_id AS touch_id, agent_id, campaign_id, vendor_id
  FROM gcalls
  UNION ALL
  SELECT DISTINCT account_id, channel, event_at, CAST(message_id AS VARCHAR), NULL, NULL, NULL
  FROM message_events WHERE delivery_status = 'SENT'
  UNION ALL
  SELECT account_id, 'FIELD_VISIT', visited_at, visit_id, agent_id, NULL, NULL
  FROM field_visits WHERE visited_at IS NOT NULL),
timeline AS (SELECT * FROM touches WHERE account_id IS NOT NULL AND touch_at IS NOT NULL)
