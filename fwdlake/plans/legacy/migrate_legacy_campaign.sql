-- uses: inserted, sequenced
WITH first_items AS (
    SELECT first_id::VARCHAR AS file_name, 1 AS line_no, first_id, item::VARCHAR AS line
    FROM (SELECT *, @json_integer(item -> 'probing_directive_id') AS first_id FROM inserted
          QUALIFY row_number() OVER (PARTITION BY first_id ORDER BY file_name, line_no, item_no) = 1)
    WHERE first_id IS NOT NULL
), converted AS (
    SELECT pd_id, agent_id, @family(destination_addr) AS ip_version, protocol, destination_addr, near_ttl,
           first_half_word, second_half_word
    FROM (@parsed(first_items))
    WHERE fault IS NULL
), unpacked AS (
    SELECT *, probing_directive_id AS pd_id, octet_length(near_reply_address) > 0 AS near,
           octet_length(far_reply_address) > 0 AS far,
           [capture_time - to_seconds(nullif((time_deltas >> shift) & 63, 63)) FOR shift IN [6, 12, 18, 24]] AS times
    FROM sequenced
)
SELECT pd_id, converted.* EXCLUDE (pd_id), count(capture_time) AS observations,
       count(agent_id) FILTER (NOT regexp_full_match(near_wide, '0{20}(0000|ffff)0{8}')) AS fdh_rows,
       max(nullif(time_deltas & 63, 63))::SMALLINT AS max_transit_s,
       min(least(if(near, times[1], NULL), if(far, times[3], NULL))) AS first_sent,
       max(greatest(if(near, times[2], NULL), if(far, times[4], NULL))) AS last_received
FROM converted FULL JOIN unpacked USING (pd_id)
GROUP BY ALL
