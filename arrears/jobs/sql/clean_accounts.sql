-- Accounts with missing and unresolved borrower-link flags against the clean borrower ids.
WITH ids AS (SELECT DISTINCT borrower_id FROM borrowers WHERE borrower_id IS NOT NULL)
SELECT a.*, a.borrower_id IS NULL AS borrower_link_missing_flag,
       a.borrower_id IS NOT NULL AND i.borrower_id IS NULL AS borrower_link_unresolved_flag
FROM accounts a LEFT JOIN ids i ON a.borrower_id = i.borrower_id
