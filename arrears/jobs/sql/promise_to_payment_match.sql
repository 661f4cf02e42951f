-- Each promise (exact copies removed) with the successful golden payments on its account from
-- its creation to the end of its promised date, and whether they cover the promised amount.
WITH /*golden_payments*/,
d AS (SELECT DISTINCT * FROM promises_to_pay),
paid AS (SELECT d.ptp_id, d.account_id, d.created_at, d.promised_at, d.promised_amount, d.status,
                CASE WHEN d.created_at IS NOT NULL AND d.promised_at IS NOT NULL
                     THEN CAST(COALESCE((SELECT SUM(g.amount) FROM gp g
                                         WHERE g.is_valid_recovery = 1 AND g.account_id = d.account_id
                                           AND g.event_at_utc >= d.created_at
                                           AND g.event_at_utc < d.promised_at + INTERVAL 1 DAY), 0)
                               AS DECIMAL(28, 2)) END AS paid_amount
         FROM d)
SELECT *, COALESCE(paid_amount >= promised_amount AND promised_amount > 0, FALSE) AS kept_by_payment FROM paid
