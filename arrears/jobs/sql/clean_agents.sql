-- Latest agent snapshot per id (null updated_at loses, ties to the later row).
WITH raw_a AS (SELECT *, row_number() OVER () AS srn FROM agents),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY agent_id ORDER BY updated_at DESC NULLS LAST, srn DESC) AS rk
           FROM raw_a WHERE agent_id IS NOT NULL)
SELECT agent_id, employee_code, agent_name, vendor_id, team, status, joined_at, updated_at
FROM ranked WHERE rk = 1
