-- uses: joined
SELECT ip_version, protocol, near_ttl, count(*) AS observations, count(DISTINCT pd_id) AS directives,
       count(near_addr) / count(*) AS near_rate, count(far_addr) / count(*) AS far_rate,
       count(near_addr || far_addr) / count(*) AS both_rate,
       count(*) FILTER (destination_addr IN (near_addr, far_addr)) AS destination_rows
FROM joined
GROUP BY ALL
