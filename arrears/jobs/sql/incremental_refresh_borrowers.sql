-- After both incremental runs the table equals golden borrowers over the whole table.
WITH raw_b AS (SELECT *, row_number() OVER () AS srn FROM borrowers),
surv AS (SELECT borrower_id, name, phone, email, city, created_at, updated_at, state, MIN(srn) AS srn
         FROM raw_b GROUP BY ALL),
flags AS (SELECT borrower_id,
                 CAST(GREATEST(COUNT(DISTINCT name), COUNT(DISTINCT phone), COUNT(DISTINCT email),
                               COUNT(DISTINCT city), COUNT(DISTINCT state)) > 1 AS INTEGER) AS f
          FROM surv WHERE borrower_id IS NOT NULL GROUP BY borrower_id),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY borrower_id ORDER BY updated_at DESC NULLS FIRST, srn DESC) AS rk
           FROM surv WHERE borrower_id IS NOT NULL)
SELECT r.borrower_id, r.name, r.phone, r.email, r.city, r.updated_at, f.f AS borrower_profile_conflict_flag
FROM ranked r JOIN flags f ON r.borrower_id = f.borrower_id WHERE r.rk = 1
