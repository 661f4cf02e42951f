-- Each successful payment with its account's latest touch within 30 days, else no prior touch.
WITH /*golden_payments*/, /*golden_calls*/, /*touches*/, /*latest_touch*/
SELECT * FROM attributed
