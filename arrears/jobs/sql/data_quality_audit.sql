-- Raw against golden rows per entity, with exact copies removed, conflicting ids and null keys.
WITH /*golden_counts*/
SELECT dataset, CAST(raw_rows AS BIGINT) AS raw_rows, CAST(golden_rows AS BIGINT) AS golden_rows,
       CAST(raw_rows - golden_rows AS BIGINT) AS rows_removed,
       CAST(dup_removed AS BIGINT) AS exact_duplicate_rows_removed,
       CAST(conflicting AS BIGINT) AS conflicting_identifier_rows_flagged, CAST(null_keys AS BIGINT) AS null_key_rows,
       CASE dataset
         WHEN 'borrowers' THEN 'exact duplicates removed; latest snapshot per borrower_id; conflicts flagged'
         WHEN 'accounts' THEN 'all rows kept; missing borrower flagged'
         WHEN 'agents' THEN 'latest snapshot per agent_id; conflicts and shared employee codes flagged'
         WHEN 'calls' THEN 'exact duplicates removed; reused call ids kept and flagged; UTC added'
         ELSE 'exact duplicates removed; most complete version per payment_id kept' END AS notes,
       CAST(raw_rows - golden_rows AS DOUBLE) * 100.0 / NULLIF(raw_rows, 0) AS reduction_pct
FROM gc
