-- uses: compute_fdhs, stepped
WITH hops AS (
    SELECT agent_id, ip_version, near_addr, destination_addr, far_addr, count(*) FILTER (far_addr <> old_far_addr) AS entries,
           count(*) / sum(count(*)) OVER (PARTITION BY agent_id, ip_version, near_addr, destination_addr) AS share
    FROM stepped
    GROUP BY agent_id, ip_version, near_addr, destination_addr, far_addr
)
SELECT agent_id, ip_version, near_addr, destination_addr, observations, far_replies, count(far_addr) AS next_hops,
       coalesce(sum(entries), 0)::BIGINT AS switches, first(far_addr ORDER BY share DESC, far_addr) AS dominant_far_addr,
       max(share) AS dominant_share, sum(share * log2(1 / share)) AS entropy_bits
FROM (SELECT agent_id, ip_version, near_addr, destination_addr, count(*) AS observations, count(far_addr) AS far_replies
      FROM compute_fdhs GROUP BY ALL)
LEFT JOIN hops USING (agent_id, ip_version, near_addr, destination_addr)
GROUP BY ALL
