-- uses: core_rows
SELECT folder, row_no, pd_id, capture_time, near_wide AS near_reply_addr, far_wide AS far_reply_addr
FROM core_rows
WHERE row_no >= n // 4 AND row_no < n // 4 + n // 2
