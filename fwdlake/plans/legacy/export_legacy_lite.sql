-- uses: sequenced
SELECT sequence_number, probing_directive_id, near_wide AS near_reply_address, far_wide AS far_reply_address,
       epoch(capture_time)::BIGINT AS capture_timestamp
FROM sequenced
