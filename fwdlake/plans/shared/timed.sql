SELECT *,
       CASE WHEN NOT regexp_full_match(near_wide, '0{20}(0000|ffff)0{8}') THEN near_wide END AS near_addr,
       CASE WHEN NOT regexp_full_match(far_wide, '0{20}(0000|ffff)0{8}') THEN far_wide END AS far_addr
FROM (SELECT *, interval_start + to_seconds(capture_second) AS capture_time,
             @widen(near_reply_addr) AS near_wide, @widen(far_reply_addr) AS far_wide
      FROM captures)
