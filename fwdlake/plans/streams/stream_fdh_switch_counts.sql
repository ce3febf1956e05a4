-- uses: stepped
SELECT agent_id, ip_version, near_addr, destination_addr, count(*) FILTER (far_addr <> old_far_addr) AS switches,
       max(capture_time) FILTER (far_addr <> old_far_addr) AS last_switch, arg_max(far_addr, step_no) AS current_far_addr
FROM stepped
GROUP BY ALL
