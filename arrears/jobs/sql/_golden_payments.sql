-- Shared fragment: golden payment rows (scripted rules) as CTE "gp".
-- Source position is DuckDB's scan-order row number, which equals file order for a
-- single-row-group file.
raw_p AS (SELECT *, row_number() OVER () AS srn FROM payments),
surv_p AS (SELECT payment_id, account_id, borrower_id, event_at, payment_reference, amount,
                  payment_status, payment_method, provider_id, ingested_at, MIN(srn) AS source_row_number
           FROM raw_p GROUP BY ALL),
master_p AS (SELECT account_id, CASE WHEN MIN(borrower_id) = MAX(borrower_id) THEN MIN(borrower_id) END AS mb
             FROM accounts WHERE account_id IS NOT NULL GROUP BY account_id),
res_p AS (SELECT s.*, s.borrower_id AS raw_borrower_id, m.mb, COALESCE(m.mb, s.borrower_id) AS rb
          FROM surv_p s LEFT JOIN master_p m ON s.account_id = m.account_id),
ids_p AS (SELECT payment_id, COUNT(*) AS payment_id_rows, COUNT(DISTINCT account_id) AS payment_accounts,
                 COUNT(DISTINCT event_at) AS payment_times, COUNT(DISTINCT payment_status) AS payment_statuses
          FROM surv_p WHERE payment_id IS NOT NULL GROUP BY payment_id),
refs_p AS (SELECT payment_reference, COUNT(*) AS reference_row_count,
                  COUNT(DISTINCT account_id) AS reference_account_count
           FROM surv_p WHERE payment_reference IS NOT NULL GROUP BY payment_reference),
ranked_p AS (SELECT *, ROW_NUMBER() OVER (
               PARTITION BY payment_id
               ORDER BY (CAST(account_id IS NOT NULL AS INTEGER) + CAST(rb IS NOT NULL AS INTEGER)
                         + CAST(event_at IS NOT NULL AS INTEGER) + CAST(payment_reference IS NOT NULL AS INTEGER)
                         + CAST(amount IS NOT NULL AS INTEGER) + CAST(payment_status IS NOT NULL AS INTEGER)
                         + CAST(payment_method IS NOT NULL AS INTEGER) + CAST(provider_id IS NOT NULL AS INTEGER)) DESC,
                        event_at DESC NULLS LAST, source_row_number ASC) AS rk
             FROM res_p WHERE payment_id IS NOT NULL),
gp AS (SELECT r.payment_id, r.account_id, r.event_at, r.payment_reference, r.amount, r.payment_status,
              r.payment_method, r.provider_id, r.ingested_at, CAST(r.source_row_number AS BIGINT) AS source_row_number,
              0 AS exact_duplicate_flag, CAST(i.payment_id_rows AS BIGINT) AS payment_id_rows,
              CAST(i.payment_accounts AS BIGINT) AS payment_accounts, CAST(i.payment_times AS BIGINT) AS payment_times,
              CAST(i.payment_statuses AS BIGINT) AS payment_statuses,
              CAST(i.payment_id_rows > 1 AS INTEGER) AS payment_id_conflict_flag,
              CASE WHEN r.mb IS NOT NULL THEN 'account_master' ELSE 'raw_event_borrower' END AS borrower_resolution_rule,
              r.rb AS borrower_id,
              CAST(COALESCE(r.mb IS NOT NULL AND r.raw_borrower_id IS NOT NULL AND r.mb <> r.raw_borrower_id, FALSE) AS INTEGER)
                AS borrower_id_mismatch_flag,
              CAST(r.mb IS NULL AS INTEGER) AS account_missing_flag, r.raw_borrower_id,
              CAST(f.reference_row_count AS BIGINT) AS reference_row_count,
              CAST(f.reference_account_count AS BIGINT) AS reference_account_count,
              CAST(COALESCE(f.reference_row_count > 1 AND f.reference_account_count > 1, FALSE) AS INTEGER)
                AS payment_reference_collision_flag,
              CAST(COALESCE(r.payment_status = 'SUCCESS' AND r.amount > 0, FALSE) AS INTEGER) AS is_valid_recovery,
              r.event_at AS event_at_utc
       FROM ranked_p r LEFT JOIN ids_p i ON r.payment_id = i.payment_id
       LEFT JOIN refs_p f ON r.payment_reference = f.payment_reference
       WHERE r.rk = 1)
