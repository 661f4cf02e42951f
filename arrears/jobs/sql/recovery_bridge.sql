-- Monthly change in recovery split into volume, mix, rate and outside effects.
WITH /*golden_payments*/,
e AS (SELECT account_id, CAST(date_trunc('month', eligible_month) AS DATE) AS month FROM accounts_eligibility
      GROUP BY ALL HAVING COUNT(*) FILTER (WHERE is_eligible) > 0 AND COUNT(*) FILTER (WHERE NOT is_eligible) = 0),
raw_acc AS (SELECT *, row_number() OVER () AS srn FROM accounts),
spine AS (SELECT * FROM raw_acc QUALIFY ROW_NUMBER() OVER (PARTITION BY account_id ORDER BY outstanding_amount DESC NULLS LAST, srn) = 1),
p AS (SELECT account_id, CAST(date_trunc('month', event_at) AS DATE) AS month, SUM(amount) AS rec
      FROM gp WHERE is_valid_recovery = 1 GROUP BY ALL),
seg AS (SELECT e.month, COALESCE(s.risk_segment, '?') AS seg, COUNT(*) AS n, COALESCE(SUM(p.rec), 0) AS rec
        FROM e LEFT JOIN spine s ON e.account_id = s.account_id LEFT JOIN p ON p.account_id = e.account_id AND p.month = e.month
        GROUP BY ALL),
tot AS (SELECT month, SUM(n) AS n, SUM(rec) AS rec FROM seg GROUP BY month),
every AS (SELECT month, SUM(rec) AS rec FROM p GROUP BY month),
pairs AS (SELECT t.month, t.n AS cn, t.rec AS cr, o.month AS om, o.n AS pn, o.rec AS pr
          FROM tot t JOIN tot o ON o.month = t.month - INTERVAL 1 MONTH),
parts AS (SELECT pairs.month, x.seg, COALESCE(a.n, 0) AS n, CAST(COALESCE(a.rec, 0) AS DOUBLE) AS rec, COALESCE(b.n, 0) AS n0,
                 CASE WHEN b.n > 0 THEN CAST(b.rec AS DOUBLE) / b.n ELSE CAST(pr AS DOUBLE) / pn END AS r0, cn, pn
          FROM pairs CROSS JOIN (SELECT DISTINCT seg FROM seg) x
          LEFT JOIN seg a ON a.month = pairs.month AND a.seg = x.seg LEFT JOIN seg b ON b.month = pairs.om AND b.seg = x.seg),
fx AS (SELECT month, SUM((n - cn * n0 / pn) * r0) AS mix, SUM(CASE WHEN n > 0 THEN rec - n * r0 ELSE 0 END) AS rate
       FROM parts GROUP BY month)
SELECT pairs.month, CAST(COALESCE(a.rec, 0) - COALESCE(b.rec, 0) AS DECIMAL(28, 2)) AS recovery_change,
       (cn - pn) * CAST(pr AS DOUBLE) / pn AS volume_effect, mix AS mix_effect, rate AS rate_effect,
       CAST(COALESCE(a.rec, 0) - cr - COALESCE(b.rec, 0) + pr AS DECIMAL(28, 2)) AS outside_effect
FROM pairs JOIN fx ON fx.month = pairs.month LEFT JOIN every a ON a.month = pairs.month LEFT JOIN every b ON b.month = pairs.om
