-- uses: known
SELECT if(grouping(agent_id) = 1, 'total', 'agent') AS scope, coalesce(agent_id, '') AS agent_id, count(*) AS directives,
       count(DISTINCT known.agent_id) AS agents, count(DISTINCT destination_addr) AS destinations,
       count(*) FILTER (ip_version = 4) AS ipv4, count(*) FILTER (ip_version = 6) AS ipv6,
       count(*) FILTER (protocol = 1) AS icmp, count(*) FILTER (protocol = 17) AS udp,
       count(*) FILTER (protocol = 58) AS icmpv6, min(pd_id) AS first_pd_id, max(pd_id) AS last_pd_id
FROM known
GROUP BY ROLLUP (known.agent_id)
