-- Accounts whose borrower is missing or matches no clean borrower id.
WITH clean_ids AS (SELECT DISTINCT borrower_id FROM borrowers WHERE borrower_id IS NOT NULL)
SELECT CAST(COUNT(*) AS BIGINT) AS total_accounts,
       CAST(COUNT(*) FILTER (WHERE a.borrower_id IS NULL) AS BIGINT) AS missing_borrower_id,
       CAST(COUNT(*) FILTER (WHERE a.borrower_id IS NOT NULL AND c.borrower_id IS NULL) AS BIGINT)
         AS unresolved_borrower_id
FROM accounts a LEFT JOIN clean_ids c ON a.borrower_id = c.borrower_id
