-- uses: joined, parse_agent_lookups
SELECT file_path, row_pos, joined.agent_id, capture_time, near_addr, far_addr, v.snapshot_time,
       string_split(zone, '/')[-1] AS zone, status AS vm_status, agent_image
FROM joined
ASOF LEFT JOIN vm_listings v ON v.name = joined.agent_id AND capture_time >= v.snapshot_time
LEFT JOIN parse_agent_lookups p ON p.agent_id = v.name AND p.snapshot_time = v.snapshot_time
WHERE near_addr IS NOT NULL
