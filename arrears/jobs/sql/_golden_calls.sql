-- Shared fragment: golden call rows as CTE "gcalls". Strict UTC: the zone must be an IANA-style
-- name known to the time-zone database; wall times that are skipped or doubled by a clock
-- change give NULL (checked one day before and after, whichever offset the database picks).
raw_c AS (SELECT *, row_number() OVER () AS srn FROM calls),
surv_c AS (SELECT call_id, account_id, borrower_id, event_at, agent_id, campaign_id, direction, vendor_id,
                  call_status, duration_sec, timezone, ingested_at, MIN(srn) AS source_row_number
           FROM raw_c GROUP BY ALL),
stats_c AS (SELECT call_id, COUNT(*) AS call_id_rows, COUNT(DISTINCT account_id) AS call_accounts,
                   COUNT(DISTINCT event_at) AS call_times, COUNT(DISTINCT agent_id) AS call_agents,
                   COUNT(DISTINCT call_status) AS call_statuses
            FROM surv_c WHERE call_id IS NOT NULL GROUP BY call_id),
master_c AS (SELECT account_id, CASE WHEN MIN(borrower_id) = MAX(borrower_id) THEN MIN(borrower_id) END AS mb
             FROM accounts WHERE account_id IS NOT NULL GROUP BY account_id),
zones_c AS (SELECT name FROM pg_timezone_names()
            WHERE name LIKE '%/%' OR name IN ('UTC', 'GMT', 'UCT', 'Zulu', 'Universal', 'Greenwich', 'EST', 'MST',
                                              'HST', 'EST5EDT', 'CST6CDT', 'MST7MDT', 'PST8PDT', 'CET', 'EET',
                                              'MET', 'WET')),
conv_c AS (SELECT s.*, z.name AS zone,
                  timezone('UTC', timezone(z.name, s.event_at)) AS u,
                  timezone('UTC', timezone(z.name, s.event_at - INTERVAL 1 DAY)) + INTERVAL 1 DAY AS u_prev,
                  timezone('UTC', timezone(z.name, s.event_at + INTERVAL 1 DAY)) - INTERVAL 1 DAY AS u_next
           FROM surv_c s LEFT JOIN zones_c z ON s.timezone = z.name),
utc_c AS (SELECT *,
                 CASE WHEN zone IS NULL OR event_at IS NULL THEN NULL
                      WHEN timezone(zone, timezone('UTC', u)) <> event_at THEN NULL
                      WHEN u_prev <> u AND timezone(zone, timezone('UTC', u_prev)) = event_at THEN NULL
                      WHEN u_next <> u AND timezone(zone, timezone('UTC', u_next)) = event_at THEN NULL
                      ELSE u END AS event_at_utc
          FROM conv_c),
gcalls AS (SELECT c.call_id, c.account_id, c.event_at, c.agent_id, c.campaign_id, c.direction, c.vendor_id,
                  c.call_status, c.duration_sec, c.timezone, c.ingested_at,
                  CAST(c.source_row_number AS BIGINT) AS source_row_number, 0 AS exact_duplicate_flag,
                  CAST(s.call_id_rows AS BIGINT) AS call_id_rows, CAST(s.call_accounts AS BIGINT) AS call_accounts,
                  CAST(s.call_times AS BIGINT) AS call_times, CAST(s.call_agents AS BIGINT) AS call_agents,
                  CAST(s.call_statuses AS BIGINT) AS call_statuses,
                  CAST(COALESCE(s.call_id_rows > 1, FALSE) AS INTEGER) AS call_id_conflict_flag,
                  CASE WHEN m.mb IS NOT NULL THEN 'account_master' ELSE 'raw_event_borrower' END
                    AS borrower_resolution_rule,
                  COALESCE(m.mb, c.borrower_id) AS borrower_id,
                  CAST(COALESCE(m.mb IS NOT NULL AND c.borrower_id IS NOT NULL AND m.mb <> c.borrower_id, FALSE) AS INTEGER)
                    AS borrower_id_mismatch_flag,
                  CAST(m.mb IS NULL AS INTEGER) AS account_missing_flag, c.borrower_id AS raw_borrower_id,
                  CAST(c.timezone IS NOT NULL AS INTEGER) AS event_timezone_present_flag,
                  CAST(c.event_at_utc AS TIMESTAMP) AS event_at_utc
           FROM utc_c c LEFT JOIN stats_c s ON c.call_id = s.call_id LEFT JOIN master_c m ON c.account_id = m.account_id)
