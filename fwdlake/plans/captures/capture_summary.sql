-- uses: timed
SELECT if(grouping(file_path) = 1, 'total', 'file') AS scope, coalesce(file_path, '') AS file_path, count(*) AS row_count,
       count(DISTINCT pd_id) AS directives, min(capture_time) AS first_capture, max(capture_time) AS last_capture,
       count(*) - count(near_reply_addr) AS null_near, count(*) - count(far_reply_addr) AS null_far,
       count(*) FILTER (octet_length(near_reply_addr) NOT IN (4, 16) OR octet_length(far_reply_addr) NOT IN (4, 16))
           AS malformed_rows,
       count(*) FILTER (near_wide IS DISTINCT FROM near_addr OR far_wide IS DISTINCT FROM far_addr) AS zero_rows,
       count(*) - count(fie_transit_s) AS null_transit,
       count(*) FILTER (255 IN (fie_transit_s, near_reply_age_s, far_reply_age_s)) AS saturated_rows,
       count(*) - count(DISTINCT (timed.file_path, interval_start, pd_id, capture_second, near_reply_addr, far_reply_addr,
                                  near_reply_age_s, far_reply_age_s, fie_transit_s)) AS repeated_rows
FROM timed
GROUP BY ROLLUP (timed.file_path)
