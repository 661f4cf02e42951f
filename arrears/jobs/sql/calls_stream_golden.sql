-- After the whole table has streamed in, the rows equal golden calls (positions aside).
WITH /*golden_calls*/
SELECT call_id, account_id, event_at, call_status, call_id_rows, borrower_id, event_at_utc FROM gcalls
