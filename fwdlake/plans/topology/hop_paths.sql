-- uses: joined
WITH votes AS (
    SELECT agent_id, destination_addr, protocol, first_half_word, second_half_word, @day(capture_time) AS path_date, ttl, hop,
           count(*) AS n
    FROM (SELECT *, unnest([near_ttl::INTEGER, near_ttl + 1]) AS ttl, unnest([near_addr, far_addr]) AS hop FROM joined)
    WHERE hop IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (ttl, winner), list(ttl ORDER BY ttl) AS ttls, list(winner ORDER BY ttl) AS hops,
       (max(ttl) - min(ttl) + 1 - count(*))::INTEGER AS missing_hops, bool_or(winner = destination_addr) AS reached
FROM (SELECT * EXCLUDE (hop, n), first(hop ORDER BY n DESC, hop) AS winner FROM votes GROUP BY ALL)
GROUP BY ALL
