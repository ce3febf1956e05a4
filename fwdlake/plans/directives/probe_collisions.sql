-- uses: joined
WITH issued AS (SELECT DISTINCT pd_id, agent_id, destination_addr, near_ttl, capture_time FROM joined)
SELECT a.pd_id AS lower_pd_id, b.pd_id AS upper_pd_id, agent_id, a.near_ttl, count(*) AS shared_seconds,
       min(capture_time) AS first_shared, max(capture_time) AS last_shared
FROM issued a JOIN issued b USING (agent_id, destination_addr, capture_time)
WHERE b.near_ttl = a.near_ttl + 1
GROUP BY ALL
