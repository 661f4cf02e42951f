-- Distinct non-null values per profile attribute and borrower, after exact dedup.
WITH d AS (SELECT DISTINCT * FROM borrowers WHERE borrower_id IS NOT NULL)
SELECT borrower_id, CAST(COUNT(DISTINCT name) AS BIGINT) AS n_name,
       CAST(COUNT(DISTINCT phone) AS BIGINT) AS n_phone, CAST(COUNT(DISTINCT email) AS BIGINT) AS n_email,
       CAST(COUNT(DISTINCT city) AS BIGINT) AS n_city, CAST(COUNT(DISTINCT state) AS BIGINT) AS n_state,
       CAST(GREATEST(COUNT(DISTINCT name), COUNT(DISTINCT phone), COUNT(DISTINCT email),
                     COUNT(DISTINCT city), COUNT(DISTINCT state)) > 1 AS INTEGER) AS conflict_flag
FROM d GROUP BY borrower_id
