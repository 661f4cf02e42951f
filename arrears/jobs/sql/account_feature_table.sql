-- One row per spine account joining the feature groups as of 2026-09-01.
WITH as_of_time AS (SELECT TIMESTAMP '2026-09-01 00:00:00' AS ts),
/*feature_table*/
SELECT * FROM ft
