-- Missing and unresolved foreign keys per relationship.
WITH b AS (SELECT DISTINCT borrower_id AS k FROM borrowers WHERE borrower_id IS NOT NULL),
     a AS (SELECT DISTINCT account_id AS k FROM accounts WHERE account_id IS NOT NULL),
     g AS (SELECT DISTINCT agent_id AS k FROM agents WHERE agent_id IS NOT NULL),
     links AS (
       SELECT 'account_borrower' AS rel, x.borrower_id AS fk, b.k AS pk FROM accounts x LEFT JOIN b ON x.borrower_id = b.k
       UNION ALL SELECT 'payment_account', x.account_id, a.k FROM payments x LEFT JOIN a ON x.account_id = a.k
       UNION ALL SELECT 'call_account', x.account_id, a.k FROM calls x LEFT JOIN a ON x.account_id = a.k
       UNION ALL SELECT 'call_agent', x.agent_id, g.k FROM calls x LEFT JOIN g ON x.agent_id = g.k)
SELECT rel AS relationship, CAST(COUNT(*) AS BIGINT) AS child_rows,
       CAST(COUNT(*) FILTER (WHERE fk IS NULL) AS BIGINT) AS missing_links,
       CAST(COUNT(*) FILTER (WHERE fk IS NOT NULL AND pk IS NULL) AS BIGINT) AS unresolved_links,
       CAST(COUNT(*) FILTER (WHERE fk IS NULL OR pk IS NULL) AS BIGINT) AS broken_links
FROM links GROUP BY rel
