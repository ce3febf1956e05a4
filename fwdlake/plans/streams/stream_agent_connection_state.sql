-- uses: agent_connection_history
SELECT agent_id, count(agent_address) OVER agent AS connects, count(*) FILTER (agent_address IS NULL) OVER agent AS disconnects,
       valid_from AS last_event_time, agent_address IS NOT NULL AS connected, agent_address AS current_address
FROM agent_connection_history
WINDOW agent AS (PARTITION BY agent_id)
QUALIFY event_no = max(event_no) OVER agent
