-- uses: joined
SELECT agent_id, destination_addr, distance, count(DISTINCT pd_id) FILTER (near_ttl > distance) AS directives_beyond,
       count(*) FILTER (near_ttl > distance) AS observations_beyond
FROM joined
JOIN (SELECT agent_id, destination_addr, min(near_ttl + if(near_addr = destination_addr, 0, 1))::INTEGER AS distance
      FROM joined WHERE destination_addr IN (near_addr, far_addr) GROUP BY ALL) USING (agent_id, destination_addr)
GROUP BY ALL
