-- uses: joined, load_agent_snapshots
WITH own AS (
    SELECT *, @prefix_bits(cidr) AS bits, if(contains(cidr, ':'), 6, 4) AS prefix_family
    FROM (SELECT agent_id, unnest(['internal_ipv4_prefix', 'external_ipv6_prefix', 'subnet_ipv6_prefix']) AS prefix_kind,
                 unnest([internal_ipv4_prefix, external_ipv6_prefix, subnet_ipv6_prefix]) AS cidr
          FROM (SELECT * FROM load_agent_snapshots QUALIFY snapshot_time = max(snapshot_time) OVER (PARTITION BY agent_id)))
    WHERE cidr IS NOT NULL
)
SELECT agent_id, prefix_kind, cidr, count(pd_id) AS observations,
       count(*) FILTER (@family(near_addr) = prefix_family AND starts_with(@ip_bits(near_addr), bits)) AS near_inside,
       count(*) FILTER (@family(far_addr) = prefix_family AND starts_with(@ip_bits(far_addr), bits)) AS far_inside
FROM own LEFT JOIN joined USING (agent_id)
GROUP BY ALL
