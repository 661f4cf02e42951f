-- Per-account SMS and WhatsApp engagement before 2026-09-01 (spine: distinct account ids).
WITH spine AS (SELECT DISTINCT account_id FROM accounts WHERE account_id IS NOT NULL),
     m AS (SELECT account_id, channel, message_id, MAX(event_at) AS last_at,
                  MAX(CASE WHEN delivery_status = 'READ' THEN 1 ELSE 0 END) AS rd
           FROM message_events WHERE event_at < TIMESTAMP '2026-09-01 00:00:00'
           GROUP BY account_id, channel, message_id),
     p AS (SELECT account_id, COUNT(*) FILTER (WHERE channel = 'SMS') AS sms,
                  COUNT(*) FILTER (WHERE channel = 'WHATSAPP') AS wa,
                  COUNT(*) FILTER (WHERE channel = 'WHATSAPP' AND rd = 1) AS wa_read,
                  MAX(last_at) FILTER (WHERE channel = 'SMS') AS last_sms,
                  MAX(last_at) FILTER (WHERE channel = 'WHATSAPP') AS last_wa, COUNT(*) AS n
           FROM m GROUP BY account_id)
SELECT s.account_id, CAST(COALESCE(sms, 0) AS BIGINT) AS sms_messages,
       CAST(COALESCE(wa, 0) AS BIGINT) AS whatsapp_messages,
       CAST(COALESCE(wa_read, 0) AS BIGINT) AS whatsapp_read,
       last_sms AS last_sms_at, last_wa AS last_whatsapp_at,
       CASE WHEN COALESCE(n, 0) > 0 THEN 1 ELSE 0 END AS digital_engaged
FROM spine s LEFT JOIN p ON s.account_id = p.account_id
