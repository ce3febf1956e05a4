-- uses: compute_fdhs
SELECT agent_id, ip_version, near_addr, destination_addr, count(*) AS observations, min(capture_time) AS first_seen,
       max(capture_time) AS last_seen,
       last(far_addr ORDER BY capture_time, pd_id, far_addr) FILTER (far_addr IS NOT NULL) AS current_far_addr,
       max(capture_time) FILTER (far_addr IS NOT NULL) AS current_far_time
FROM compute_fdhs
GROUP BY ALL
