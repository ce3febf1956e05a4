-- uses: plan_capture_load
WITH verdicts AS (
    SELECT folder, CASE WHEN count(sound) = 0 THEN 'empty' WHEN bool_and(sound) THEN 'ok' ELSE 'refused' END AS status
    FROM capture_files LEFT JOIN (SELECT file_path, sound FROM finished) USING (file_path)
    GROUP BY folder
), totals AS (
    SELECT folder, count(file_path) AS window_files, coalesce(sum(matching_rows), 0)::BIGINT AS matching_rows,
           coalesce(max(folder_directives), 0) AS directives, coalesce(sum(taken_rows), 0)::BIGINT AS rows_to_load,
           count(*) FILTER (taken_rows > 0) AS files_to_load
    FROM verdicts LEFT JOIN plan_capture_load USING (folder)
    WHERE status = 'ok'
    GROUP BY folder
)
SELECT * FROM verdicts LEFT JOIN totals USING (folder)
