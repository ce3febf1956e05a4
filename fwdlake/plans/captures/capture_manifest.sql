SELECT file_path, folder,
       CASE WHEN file_name NOT LIKE 'fies2a-%.parquet' THEN 'ignored'
            WHEN format IS DISTINCT FROM '2a' THEN 'bad_format'
            WHEN f.interval_start IS NULL THEN 'bad_start'
            WHEN coalesce(interval_seconds, 0) <= 0 THEN 'bad_length' ELSE 'ok' END AS status,
       f.interval_start, CASE WHEN status = 'ok' THEN f.interval_start + to_seconds(interval_seconds) END AS interval_end,
       count(row_pos) AS row_count,
       CASE WHEN status = 'ok' THEN count(*) FILTER (capture_second >= interval_seconds) END AS late_rows,
       min(pd_id) AS min_pd_id, max(pd_id) AS max_pd_id
FROM capture_files f LEFT JOIN captures USING (file_path)
GROUP BY file_path, folder, file_name, format, f.interval_start, interval_seconds
