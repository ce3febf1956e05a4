-- uses: sequenced, defined
SELECT sequence_number, probing_directive_id, capture_time AS capture_timestamp, near_wide AS near_address,
       destination_address, near_ttl AS ttl, far_wide AS far_address, ip_version, agent_id
FROM sequenced JOIN defined USING (probing_directive_id)
WHERE near_wide IS NOT NULL
