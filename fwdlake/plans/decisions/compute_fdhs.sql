-- uses: joined
SELECT agent_id, ip_version, near_addr, destination_addr, capture_time, pd_id, near_ttl, far_addr
FROM joined
WHERE near_addr IS NOT NULL
