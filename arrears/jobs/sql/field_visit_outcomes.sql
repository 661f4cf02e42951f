-- Field visits scheduled and made per agent and scheduled month, with outcome counts.
SELECT agent_id, CAST(date_trunc('month', scheduled_at) AS DATE) AS month, CAST(COUNT(*) AS BIGINT) AS visits,
       CAST(COUNT(visited_at) AS BIGINT) AS visited,
       CAST(COUNT(*) FILTER (WHERE outcome = 'MET_BORROWER') AS BIGINT) AS met_borrower,
       CAST(COUNT(*) FILTER (WHERE outcome = 'PAID_ON_SPOT') AS BIGINT) AS paid_on_spot,
       CAST(COUNT(visited_at) AS DOUBLE) / NULLIF(COUNT(*), 0) AS completion_rate
FROM field_visits GROUP BY 1, 2
