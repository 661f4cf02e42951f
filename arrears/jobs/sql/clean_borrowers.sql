-- Latest borrower snapshot per id (null updated_at loses, ties to the later row), with
-- a flag for ids that arrived as more than one raw row.
WITH raw_b AS (SELECT *, row_number() OVER () AS srn FROM borrowers),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY borrower_id ORDER BY updated_at DESC NULLS LAST, srn DESC) AS rk,
                  COUNT(*) OVER (PARTITION BY borrower_id) AS n
           FROM raw_b WHERE borrower_id IS NOT NULL)
SELECT borrower_id, name, phone, email, city, created_at, updated_at, state, n > 1 AS identity_conflict_flag
FROM ranked WHERE rk = 1
