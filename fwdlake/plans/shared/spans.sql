-- uses: agent_connection_history
SELECT agent_id, valid_from AS first_instant, valid_from AS last_instant, agent_address
FROM agent_connection_history
QUALIFY row_number() OVER (PARTITION BY agent_id, valid_from ORDER BY event_no) = 1
UNION ALL
SELECT agent_id, valid_from + INTERVAL 1 MICROSECOND, coalesce(valid_to - INTERVAL 1 MICROSECOND, 'infinity'), agent_address
FROM agent_connection_history
