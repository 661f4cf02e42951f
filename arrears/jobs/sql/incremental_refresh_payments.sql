-- After both incremental runs the table equals golden payments over the whole table.
WITH /*golden_payments*/
SELECT payment_id, account_id, event_at, amount, payment_status, payment_id_rows, reference_row_count,
       payment_reference_collision_flag, is_valid_recovery
FROM gp
