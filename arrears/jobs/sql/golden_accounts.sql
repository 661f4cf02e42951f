-- Every account row, with a flag for a missing borrower.
SELECT *, CAST(borrower_id IS NULL AS INTEGER) AS borrower_link_missing_flag FROM accounts
