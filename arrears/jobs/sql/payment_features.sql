-- Per-account successful payments before 2026-09-01 with mean days from touch to payment.
WITH /*golden_payments*/, /*golden_calls*/, /*touches*/, /*latest_touch*/
SELECT account_id, CAST(COUNT(*) AS BIGINT) AS successful_payments,
       CAST(SUM(amount) AS DECIMAL(28, 2)) AS successful_amount, MAX(pay_at) AS last_payment_at,
       AVG(days_since_touch) AS avg_days_touch_to_payment
FROM attributed WHERE pay_at < TIMESTAMP '2026-09-01 00:00:00' GROUP BY account_id
