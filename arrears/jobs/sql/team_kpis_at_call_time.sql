-- Monthly call results by the team of the agent's snapshot in force at the call.
WITH ag AS (SELECT *, row_number() OVER () AS srn FROM agents),
now AS (SELECT agent_id, team FROM ag WHERE agent_id IS NOT NULL
        QUALIFY ROW_NUMBER() OVER (PARTITION BY agent_id ORDER BY updated_at DESC NULLS FIRST, srn DESC) = 1),
cc AS (SELECT *, row_number() OVER () AS id FROM (SELECT DISTINCT * FROM calls)),
hit AS (SELECT cc.id, ag.team FROM cc JOIN ag ON ag.agent_id = cc.agent_id AND ag.updated_at <= cc.event_at
        QUALIFY ROW_NUMBER() OVER (PARTITION BY cc.id ORDER BY ag.updated_at DESC, ag.srn DESC) = 1)
SELECT hit.team, CAST(date_trunc('month', event_at) AS DATE) AS month, COUNT(*) AS calls,
       COUNT(*) FILTER (WHERE call_status = 'ANSWERED') AS answered_calls,
       CAST(COUNT(*) FILTER (WHERE call_status = 'ANSWERED') AS DOUBLE) / COUNT(*) AS contact_rate,
       CAST(COALESCE(SUM(duration_sec) FILTER (WHERE call_status = 'ANSWERED' AND duration_sec > 0), 0) AS BIGINT) AS talk_seconds,
       COUNT(DISTINCT cc.agent_id) AS agents, COUNT(*) FILTER (WHERE hit.team IS DISTINCT FROM now.team) AS moved_calls
FROM cc LEFT JOIN hit ON cc.id = hit.id LEFT JOIN now ON cc.agent_id = now.agent_id GROUP BY 1, 2
