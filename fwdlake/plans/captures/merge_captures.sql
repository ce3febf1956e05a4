-- uses: mergeable
SELECT folder, row_number() OVER (PARTITION BY folder ORDER BY file_start, row_pos) - 1 AS row_no, pd_id,
       floor(epoch(interval_start))::BIGINT + capture_second AS capture_time,
       capture_time - fie_transit_s AS fie_build_time,
       fie_build_time - near_reply_age_s AS near_reply_time, fie_build_time - far_reply_age_s AS far_reply_time,
       lower(hex(near_reply_addr)) AS near_reply_addr, lower(hex(far_reply_addr)) AS far_reply_addr
FROM captures JOIN mergeable USING (file_path)
