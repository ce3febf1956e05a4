-- uses: sequenced, defined, spans
SELECT sequence_number, capture_time, probing_directive_id, agent_id, ip_version, protocol, agent_address AS source_address,
       destination_address, times[1] AS production_timestamp,
       if(near, near_ttl, NULL) AS near_probe_ttl, near_wide AS near_reply_address,
       if(near, times[2], NULL) AS near_sent_timestamp, if(near, times[3], NULL) AS near_received_timestamp,
       if(far, (near_ttl + 1) % 256, NULL) AS far_probe_ttl, far_wide AS far_reply_address,
       if(far, times[4], NULL) AS far_sent_timestamp, if(far, times[5], NULL) AS far_received_timestamp
FROM (SELECT *, octet_length(near_reply_address) > 0 AS near, octet_length(far_reply_address) > 0 AS far,
             [capture_time - to_seconds(nullif((time_deltas >> shift) & 63, 63)) FOR shift IN [0, 6, 12, 18, 24]] AS times
      FROM sequenced)
JOIN defined USING (probing_directive_id)
JOIN spans USING (agent_id)
WHERE capture_time BETWEEN first_instant AND last_instant AND agent_address IS NOT NULL
