-- Payments with any earlier touch of each channel (no lower time limit); shares overlap.
WITH /*golden_payments*/, /*golden_calls*/, /*touches*/,
pays AS (SELECT payment_id, account_id, event_at_utc AS pay_at, amount FROM gp WHERE is_valid_recovery = 1),
ch AS (SELECT * FROM (VALUES ('CALL'), ('SMS'), ('WHATSAPP'), ('FIELD_VISIT')) v(channel)),
hits AS (SELECT ch.channel, p.payment_id, p.amount,
                EXISTS (SELECT 1 FROM timeline t WHERE t.account_id = p.account_id AND t.channel = ch.channel
                                                   AND t.touch_at <= p.pay_at) AS hit
         FROM ch, pays p)
SELECT channel, CAST(NULL AS INTEGER) AS window_days, CAST(COUNT(*) FILTER (WHERE hit) AS BIGINT) AS payments,
       CAST(COALESCE(SUM(amount) FILTER (WHERE hit), 0) AS DECIMAL(28, 2)) AS recovery,
       ROUND(CAST(COALESCE(SUM(amount) FILTER (WHERE hit), 0) AS DOUBLE) * 100.0 / CAST(SUM(amount) AS DOUBLE), 2)
         AS value_share_pct,
       ROUND(COUNT(*) FILTER (WHERE hit) * 100.0 / COUNT(*), 2) AS payment_share_pct
FROM hits GROUP BY channel
