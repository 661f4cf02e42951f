-- Account spine: for a repeated id, the row with the largest outstanding (nulls last), ties to
-- the first row in scan order.
WITH raw_a AS (SELECT *, row_number() OVER () AS srn FROM accounts),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY account_id ORDER BY outstanding_amount DESC NULLS LAST, srn) AS rk
           FROM raw_a WHERE account_id IS NOT NULL)
SELECT account_id, risk_segment, loan_type, dpd, outstanding_amount, principal_amount, status
FROM ranked WHERE rk = 1
