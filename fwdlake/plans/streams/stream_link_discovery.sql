-- uses: linked
SELECT hour_start, count(*) AS seen_links, count(*) FILTER (is_first) AS new_links,
       (sum(new_links) OVER (ORDER BY hour_start))::BIGINT AS total_links
FROM (SELECT hour_start, hour_start = min(hour_start) OVER (PARTITION BY near_addr, far_addr) AS is_first
      FROM (SELECT DISTINCT near_addr, far_addr, @hour(capture_time) AS hour_start FROM linked))
GROUP BY hour_start
