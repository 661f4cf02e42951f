-- Outbound calls outside 08:00-19:00 local time or beyond seven to an account in seven days.
WITH /*golden_calls*/,
o AS (SELECT *, row_number() OVER () AS id FROM gcalls WHERE direction = 'OUTBOUND'),
n AS (SELECT a.id, COUNT(*) AS n FROM o a JOIN o b ON a.account_id = b.account_id AND b.event_at_utc <= a.event_at_utc
       AND b.event_at_utc > a.event_at_utc - INTERVAL 168 HOUR GROUP BY a.id),
f AS (SELECT o.vendor_id, o.account_id, CAST(date_trunc('month', event_at) AS DATE) AS month,
             CAST(event_at AS TIME) < TIME '08:00:00' OR CAST(event_at AS TIME) >= TIME '19:00:00' AS outside,
             COALESCE(n.n > 7, FALSE) AS over
      FROM o LEFT JOIN n ON o.id = n.id)
SELECT vendor_id, month, COUNT(*) AS outbound_calls, COUNT(*) FILTER (WHERE outside) AS outside_hours,
       COUNT(*) FILTER (WHERE over) AS over_limit, COUNT(*) FILTER (WHERE outside OR over) AS breaches,
       COUNT(DISTINCT account_id) FILTER (WHERE outside OR over) AS accounts_affected,
       100.0 * COUNT(*) FILTER (WHERE outside OR over) / CAST(COUNT(*) AS DOUBLE) AS breach_rate_pct
FROM f GROUP BY vendor_id, month
