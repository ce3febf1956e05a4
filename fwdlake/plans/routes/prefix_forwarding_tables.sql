-- uses: joined, address_origins
WITH hops AS (
    SELECT near_addr, cidr, asn, destination_addr, far_addr,
           count(*) OVER (PARTITION BY near_addr, cidr, far_addr) AS votes,
           list_sort(list(DISTINCT far_addr) OVER (PARTITION BY near_addr, destination_addr)) AS used
    FROM joined JOIN address_origins ON address = destination_addr
    WHERE near_addr IS NOT NULL AND far_addr IS NOT NULL AND cidr IS NOT NULL
)
SELECT near_addr, cidr, asn, count(*) AS observations, count(DISTINCT destination_addr) AS destinations,
       list_sort(list(DISTINCT far_addr)) AS next_hops, first(far_addr ORDER BY votes DESC, far_addr) AS main_next_hop,
       count(DISTINCT used) AS next_hop_sets
FROM hops
GROUP BY ALL
