SELECT *, row_number() OVER (ORDER BY file_name, row_pos) - 1 AS sequence_number,
       to_timestamp(epoch(base_time) + capture_second) AS capture_time,
       @widen(near_reply_address) AS near_wide, @widen(far_reply_address) AS far_wide
FROM (SELECT *, try_strptime(file_name, 'fies-%Y%m%dT%H%M%SZ.duckdb') AS base_time FROM legacy_captures)
WHERE strftime(base_time, 'fies-%Y%m%dT%H%M%SZ.duckdb') = file_name
