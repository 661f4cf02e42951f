-- References on several deduplicated payment rows and several accounts.
WITH d AS (SELECT DISTINCT * FROM payments)
SELECT payment_reference, CAST(COUNT(*) AS BIGINT) AS reference_row_count,
       CAST(COUNT(DISTINCT account_id) AS BIGINT) AS reference_account_count,
       CAST(SUM(amount) AS DECIMAL(28, 2)) AS reference_amount
FROM d WHERE payment_reference IS NOT NULL
GROUP BY payment_reference HAVING COUNT(*) > 1 AND COUNT(DISTINCT account_id) > 1
