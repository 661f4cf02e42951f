-- Every customer touch across calls, sent messages and field visits made.
WITH /*golden_calls*/, /*touches*/
SELECT account_id, channel, touch_at, touch_id, agent_id, campaign_id, vendor_id FROM timeline
