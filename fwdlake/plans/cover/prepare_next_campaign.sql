-- uses: select_cover_directives
WITH exported AS (
    SELECT pd_id, if(bool_or(agent_id = '') OVER (), NULL,
                     row_number() OVER (ORDER BY near_ttl, md5(agent_id || ':' || destination_addr), pd_id) - 1) AS next_pd_id
    FROM select_cover_directives
    WHERE protocol IN (1, 58)
), lost AS (
    SELECT pd_id, count(*) AS lost_fdhs
    FROM picked p
    WHERE NOT EXISTS (SELECT 1 FROM joined j JOIN exported USING (pd_id)
                      WHERE j.near_wide IS NOT DISTINCT FROM p.near_wide AND j.destination_addr = p.destination_addr)
    GROUP BY pd_id
)
SELECT pd_id AS source_pd_id, next_pd_id, agent_id, protocol, destination_addr, near_ttl, covered_fdhs, likely_null_near,
       coalesce(lost_fdhs, 0) AS lost_fdhs
FROM select_cover_directives LEFT JOIN exported USING (pd_id) LEFT JOIN lost USING (pd_id)
