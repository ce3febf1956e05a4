WITH opened AS (
    SELECT *, string_split(zone, '/')[-1] AS zone_name, network_interfaces[1] AS nic,
           network_interfaces[1].ipv6_access_configs[1] AS v6, @rfc3339(creation_timestamp) AS created
    FROM vm_listings
    WHERE name <> 'hub-server'
    QUALIFY count(*) OVER (PARTITION BY snapshot_time) = count(created) OVER (PARTITION BY snapshot_time)
), texts AS (
    SELECT *, nic.network_ip AS inner_v4, nic.ipv6_address AS inner_v6, nic.access_configs[1].nat_ip AS outer_v4,
           v6.external_ipv6 AS outer_v6,
           if(v6.external_ipv6_prefix_length > 0, v6.external_ipv6 || '/' || v6.external_ipv6_prefix_length, NULL) AS own_range
    FROM opened
), ranges AS (
    SELECT self_link, @canonical_prefix(ip_cidr_range) AS v4_range,
           coalesce(@canonical_prefix(external_ipv6_prefix), @canonical_prefix(internal_ipv6_prefix)) AS v6_range
    FROM subnets
)
SELECT snapshot_time, name AS agent_id, regexp_extract(zone_name, '^(.*)-', 1) AS region, zone_name AS zone,
       if(nic IS NULL, '', string_split(nic.network, '/')[-1]) AS network,
       if(nic IS NULL, '', string_split(nic.subnetwork, '/')[-1]) AS subnetwork,
       string_split(machine_type, '/')[-1] AS machine_type, status AS vm_status, created AS vm_created_time,
       @rfc3339(last_start_timestamp) AS vm_last_start_time, @ip_digits(inner_v4) AS internal_ipv4,
       v4_range AS internal_ipv4_prefix, @ip_digits(outer_v4) AS external_ipv4, @ip_digits(inner_v6) AS internal_ipv6,
       @ip_digits(outer_v6) AS external_ipv6, @canonical_prefix(own_range) AS external_ipv6_prefix,
       v6_range AS subnet_ipv6_prefix
FROM texts LEFT JOIN ranges ON self_link = nic.subnetwork
