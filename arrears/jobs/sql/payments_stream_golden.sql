-- After the whole table has streamed in, the table equals golden payments.
WITH /*golden_payments*/
SELECT payment_id, account_id, event_at, amount, payment_status, payment_method, is_valid_recovery FROM gp
