-- Accounts and outstanding by status at the end of the month before and of each month of 2026.
WITH ends AS (SELECT CAST(d AS DATE) AS month, d - INTERVAL 1 SECOND AS before, d + INTERVAL 1 MONTH - INTERVAL 1 SECOND AS after
              FROM range(TIMESTAMP '2026-01-01', TIMESTAMP '2026-09-01', INTERVAL 1 MONTH) t(d)),
times AS (SELECT before AS ts FROM ends UNION SELECT after FROM ends),
st AS (SELECT ts, account_id, status
       FROM times JOIN account_status_history h ON h.recorded_at <= ts
       WHERE event_at IS NOT NULL AND status IS NOT NULL
       QUALIFY ROW_NUMBER() OVER (PARTITION BY ts, account_id ORDER BY event_at DESC, recorded_at DESC, status) = 1),
raw_acc AS (SELECT *, row_number() OVER () AS srn FROM accounts),
spine AS (SELECT * FROM raw_acc QUALIFY ROW_NUMBER() OVER (PARTITION BY account_id ORDER BY outstanding_amount DESC NULLS LAST, srn) = 1),
m AS (SELECT e.month, b.status AS from_status, n.status AS to_status, COUNT(*) AS accounts,
             CAST(COALESCE(SUM(s.outstanding_amount), 0) AS DECIMAL(28, 2)) AS outstanding
      FROM ends e JOIN st n ON n.ts = e.after LEFT JOIN st b ON b.ts = e.before AND b.account_id = n.account_id
      LEFT JOIN spine s ON s.account_id = n.account_id GROUP BY ALL)
SELECT month, from_status, to_status, accounts,
       100.0 * accounts / CAST(SUM(accounts) OVER (PARTITION BY month, from_status) AS DOUBLE) AS roll_rate_pct, outstanding
FROM m
