-- Shared fragment: latest touch within 30 days before each successful golden payment, as CTE
-- "attributed" (needs "gp" and "timeline").
pays AS (SELECT payment_id, account_id, event_at_utc AS pay_at, amount FROM gp WHERE is_valid_recovery = 1),
cand AS (SELECT p.payment_id, t.channel, t.touch_id, t.touch_at, t.agent_id, t.campaign_id, t.vendor_id,
                ROW_NUMBER() OVER (PARTITION BY p.payment_id ORDER BY t.touch_at DESC, t.channel, t.touch_id) AS rk
         FROM pays p JOIN timeline t ON p.account_id = t.account_id
          AND t.touch_at <= p.pay_at AND t.touch_at >= p.pay_at - INTERVAL 30 DAY),
attributed AS (
  SELECT p.payment_id, p.account_id, p.pay_at, p.amount, COALESCE(c.channel, 'NO_PRIOR_INTERACTION') AS channel,
         c.touch_id, c.touch_at, c.agent_id, c.campaign_id, c.vendor_id,
         CAST(FLOOR((epoch_us(p.pay_at) - epoch_us(c.touch_at)) / 86400000000) AS INTEGER) AS days_since_touch
  FROM pays p LEFT JOIN cand c ON p.payment_id = c.payment_id AND c.rk = 1)
