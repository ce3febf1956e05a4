-- uses: fdh_switches, address_origins
SELECT a.asn AS near_asn, b.asn AS old_asn, c.asn AS new_asn, count(*) AS switches,
       count(DISTINCT (agent_id, ip_version, near_addr, destination_addr)) AS handles,
       min(switch_time) AS first_switch, max(switch_time) AS last_switch
FROM fdh_switches
JOIN address_origins a ON a.address = near_addr
JOIN address_origins b ON b.address = old_far_addr
JOIN address_origins c ON c.address = new_far_addr
WHERE b.asn <> c.asn
GROUP BY ALL
