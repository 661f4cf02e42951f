-- Latest-touch channel shares for 7, 14 and 30 day windows.
WITH /*golden_payments*/, /*golden_calls*/, /*touches*/,
pays AS (SELECT payment_id, account_id, event_at_utc AS pay_at, amount FROM gp WHERE is_valid_recovery = 1),
w AS (SELECT * FROM (VALUES (7), (14), (30)) v(d)),
cand AS (SELECT w.d, p.payment_id, t.channel,
                ROW_NUMBER() OVER (PARTITION BY w.d, p.payment_id ORDER BY t.touch_at DESC, t.channel, t.touch_id) AS rk
         FROM w, pays p JOIN timeline t ON p.account_id = t.account_id
          AND t.touch_at <= p.pay_at AND t.touch_at >= p.pay_at - w.d * INTERVAL 1 DAY),
att AS (SELECT w.d AS window_days, p.amount, COALESCE(c.channel, 'NO_PRIOR_INTERACTION') AS channel
        FROM w, pays p LEFT JOIN cand c ON c.d = w.d AND c.payment_id = p.payment_id AND c.rk = 1),
per AS (SELECT window_days, channel, COUNT(*) AS payments, SUM(amount) AS recovery FROM att GROUP BY 1, 2)
SELECT CAST(window_days AS INTEGER) AS window_days, channel, CAST(payments AS BIGINT) AS payments,
       CAST(recovery AS DECIMAL(28, 2)) AS recovery,
       ROUND(CAST(recovery AS DOUBLE) * 100.0
             / CAST(SUM(recovery) OVER (PARTITION BY window_days) AS DOUBLE), 2) AS share_pct
FROM per
