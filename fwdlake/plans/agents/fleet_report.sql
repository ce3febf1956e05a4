-- uses: parse_agent_lookups
SELECT snapshot_time, agent_image, agents, healthy_agents, agents - healthy_agents - failed_lookups AS unhealthy_agents, failed_lookups
FROM (SELECT snapshot_time, coalesce(agent_image, '') AS agent_image, count(*) AS agents,
             count(*) FILTER (healthy) AS healthy_agents,
             count(version_error) FILTER (agent_service_state IS NULL) AS failed_lookups
      FROM parse_agent_lookups GROUP BY ALL)
