-- uses: parse_agent_lookups
SELECT agent_id, min(snapshot_time) AS loop_start, max(snapshot_time) AS loop_end, count(*) AS snapshots,
       arg_max(restarts, snapshot_time) - arg_min(restarts, snapshot_time) AS restarts_added,
       max(snapshot_time) = max(last_time) AS ongoing
FROM (SELECT *, count(*) FILTER (restarts <= before) OVER (PARTITION BY agent_id ORDER BY snapshot_time) AS chain
      FROM (SELECT agent_id, snapshot_time, agent_service_restarts AS restarts,
                   lag(agent_service_restarts) OVER (PARTITION BY agent_id ORDER BY snapshot_time) AS before,
                   max(snapshot_time) OVER (PARTITION BY agent_id) AS last_time
            FROM parse_agent_lookups WHERE agent_service_restarts IS NOT NULL))
GROUP BY agent_id, chain
HAVING restarts_added >= 3
