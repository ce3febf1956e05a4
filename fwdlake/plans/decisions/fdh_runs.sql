-- uses: stepped
SELECT agent_id, ip_version, near_addr, destination_addr, run_no, far_addr, min(capture_time) AS run_start,
       max(capture_time) AS run_end, (epoch_us(max(capture_time)) - epoch_us(min(capture_time))) // 1000000 AS duration_s,
       count(*) AS observations
FROM (SELECT *, count(*) FILTER (far_addr IS DISTINCT FROM old_far_addr)
                    OVER (PARTITION BY agent_id, ip_version, near_addr, destination_addr ORDER BY step_no) AS run_no
      FROM stepped)
GROUP BY ALL
