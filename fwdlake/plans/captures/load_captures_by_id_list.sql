-- uses: accepted, timed, listed
SELECT list_name, file_path, row_pos, pd_id, capture_time, near_wide AS near_reply_addr, far_wide AS far_reply_addr
FROM timed JOIN accepted USING (file_path) JOIN listed USING (pd_id)
