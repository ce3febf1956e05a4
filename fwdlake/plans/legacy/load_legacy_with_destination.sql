-- uses: sequenced, defined, spans
SELECT sequence_number, probing_directive_id, destination_address, near_wide AS near_reply_address, far_wide AS far_reply_address,
       CASE WHEN octet_length(s.near_reply_address) > 0 OR octet_length(s.far_reply_address) > 0
            THEN near_ttl END AS near_probe_ttl,
       capture_time AS capture_timestamp
FROM sequenced s JOIN defined USING (probing_directive_id) JOIN spans USING (agent_id)
WHERE capture_time BETWEEN first_instant AND last_instant AND agent_address IS NOT NULL
