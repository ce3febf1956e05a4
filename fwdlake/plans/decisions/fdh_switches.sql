-- uses: stepped
SELECT agent_id, ip_version, near_addr, destination_addr,
       row_number() OVER (PARTITION BY agent_id, ip_version, near_addr, destination_addr ORDER BY step_no) AS switch_no,
       capture_time AS switch_time, previous_time, pd_id, old_far_addr, far_addr AS new_far_addr
FROM stepped
WHERE far_addr <> old_far_addr
