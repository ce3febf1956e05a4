-- uses: compute_fdhs
SELECT near_addr, count(DISTINCT far_addr) AS next_hops, count(before) AS pair_count,
       count(*) FILTER (before <> far_addr) AS changes,
       CASE WHEN next_hops = 1 THEN 'single' WHEN max(destination_hops) = 1 THEN 'per_destination'
            WHEN changes = 0 THEN 'per_flow' WHEN changes * 3 >= pair_count THEN 'per_packet' ELSE 'rerouted' END AS behaviour
FROM (SELECT *, lag(far_addr) OVER (PARTITION BY near_addr, pd_id ORDER BY capture_time, far_addr) AS before,
             count(DISTINCT far_addr) OVER (PARTITION BY near_addr, destination_addr) AS destination_hops
      FROM compute_fdhs WHERE far_addr IS NOT NULL)
GROUP BY near_addr
