-- Each raw call row with its source position and whether an earlier row is identical.
WITH raw_c AS (SELECT *, row_number() OVER () AS srn FROM calls),
firsts AS (SELECT call_id, account_id, borrower_id, event_at, agent_id, campaign_id, direction, vendor_id,
                  call_status, duration_sec, timezone, ingested_at, MIN(srn) AS first_srn
           FROM raw_c GROUP BY ALL)
SELECT r.call_id, CAST(r.srn AS BIGINT) AS source_row_number, CAST(r.srn <> f.first_srn AS INTEGER) AS exact_duplicate_flag
FROM raw_c r JOIN firsts f
  ON r.call_id IS NOT DISTINCT FROM f.call_id AND r.account_id IS NOT DISTINCT FROM f.account_id
 AND r.borrower_id IS NOT DISTINCT FROM f.borrower_id AND r.event_at IS NOT DISTINCT FROM f.event_at
 AND r.agent_id IS NOT DISTINCT FROM f.agent_id AND r.campaign_id IS NOT DISTINCT FROM f.campaign_id
 AND r.direction IS NOT DISTINCT FROM f.direction AND r.vendor_id IS NOT DISTINCT FROM f.vendor_id
 AND r.call_status IS NOT DISTINCT FROM f.call_status AND r.duration_sec IS NOT DISTINCT FROM f.duration_sec
 AND r.timezone IS NOT DISTINCT FROM f.timezone AND r.ingested_at IS NOT DISTINCT FROM f.ingested_at
