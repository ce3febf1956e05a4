-- uses: linked, known
SELECT near_addr, far_addr, count(*) AS observations, count(DISTINCT pd_id) AS directives, count(DISTINCT agent_id) AS agents,
       count(DISTINCT destination_addr) AS destinations, min(capture_time) AS first_seen, max(capture_time) AS last_seen,
       count(DISTINCT @hour(capture_time)) AS active_hours
FROM linked LEFT JOIN known USING (pd_id)
GROUP BY ALL
