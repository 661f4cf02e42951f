-- Current agent profiles: latest snapshot (null updated_at counts as latest, ties to the later
-- row), conflict flag, and a flag for employee codes on more than one raw row (nulls match).
WITH raw_a AS (SELECT *, row_number() OVER () AS srn FROM agents),
codes AS (SELECT employee_code, COUNT(*) AS n FROM agents GROUP BY employee_code),
flags AS (SELECT agent_id,
                 CAST(GREATEST(COUNT(DISTINCT employee_code), COUNT(DISTINCT agent_name), COUNT(DISTINCT vendor_id),
                               COUNT(DISTINCT team), COUNT(DISTINCT status), COUNT(DISTINCT joined_at)) > 1 AS INTEGER) AS f
          FROM agents WHERE agent_id IS NOT NULL GROUP BY agent_id),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY agent_id ORDER BY updated_at DESC NULLS FIRST, srn DESC) AS rk
           FROM raw_a WHERE agent_id IS NOT NULL)
SELECT r.agent_id, r.employee_code, r.agent_name, r.vendor_id, r.team, r.status, r.joined_at, r.updated_at,
       f.f AS agent_profile_conflict_flag,
       CAST(COALESCE(c.n, 0) > 1 AS INTEGER) AS employee_code_not_unique_global_flag,
       'latest_updated_at_after_retaining_agent_id' AS profile_snapshot_rule
FROM ranked r JOIN flags f ON r.agent_id = f.agent_id
LEFT JOIN codes c ON r.employee_code IS NOT DISTINCT FROM c.employee_code
WHERE r.rk = 1
