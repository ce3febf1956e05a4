-- uses: accepted, timed
SELECT folder, '2a' AS source_format, pd_id, capture_time, fie_transit_s,
       near_wide AS near_reply_addr, far_wide AS far_reply_addr,
       NULL::TIMESTAMPTZ AS near_probe_sent_time,
       CASE WHEN octet_length(timed.near_reply_addr) > 0
            THEN capture_time - to_seconds(fie_transit_s + near_reply_age_s) END AS near_reply_recv_time,
       NULL::TIMESTAMPTZ AS far_probe_sent_time,
       CASE WHEN octet_length(timed.far_reply_addr) > 0
            THEN capture_time - to_seconds(fie_transit_s + far_reply_age_s) END AS far_reply_recv_time
FROM timed JOIN accepted USING (file_path)
