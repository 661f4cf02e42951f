-- Local and strict-UTC call times with local hour and local and UTC dates.
WITH zones_c AS (SELECT name FROM pg_timezone_names()
                 WHERE name LIKE '%/%' OR name IN ('UTC', 'GMT', 'UCT', 'Zulu', 'Universal', 'Greenwich', 'EST', 'MST',
                                                   'HST', 'EST5EDT', 'CST6CDT', 'MST7MDT', 'PST8PDT', 'CET', 'EET',
                                                   'MET', 'WET')),
conv AS (SELECT c.call_id, c.event_at, c.timezone, z.name AS zone,
                timezone('UTC', timezone(z.name, c.event_at)) AS u,
                timezone('UTC', timezone(z.name, c.event_at - INTERVAL 1 DAY)) + INTERVAL 1 DAY AS u_prev,
                timezone('UTC', timezone(z.name, c.event_at + INTERVAL 1 DAY)) - INTERVAL 1 DAY AS u_next
         FROM calls c LEFT JOIN zones_c z ON c.timezone = z.name),
utc AS (SELECT call_id, event_at, timezone,
               CAST(CASE WHEN zone IS NULL OR event_at IS NULL THEN NULL
                         WHEN timezone(zone, timezone('UTC', u)) <> event_at THEN NULL
                         WHEN u_prev <> u AND timezone(zone, timezone('UTC', u_prev)) = event_at THEN NULL
                         WHEN u_next <> u AND timezone(zone, timezone('UTC', u_next)) = event_at THEN NULL
                         ELSE u END AS TIMESTAMP) AS event_at_utc
        FROM conv)
SELECT call_id, event_at, timezone, event_at_utc, CAST(hour(event_at) AS INTEGER) AS local_hour,
       CAST(event_at AS DATE) AS local_date, CAST(event_at_utc AS DATE) AS utc_date
FROM utc
