-- uses: compute_fdhs
SELECT *, lag(far_addr) OVER history AS old_far_addr, lag(capture_time) OVER history AS previous_time,
       row_number() OVER history AS step_no
FROM compute_fdhs
WHERE far_addr IS NOT NULL
WINDOW history AS (PARTITION BY agent_id, ip_version, near_addr, destination_addr ORDER BY capture_time, pd_id, far_addr)
