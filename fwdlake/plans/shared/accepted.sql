-- uses: finished
SELECT file_path, folder, interval_start AS file_start, interval_end AS file_end, interval_seconds
FROM finished
WHERE folder NOT IN (SELECT folder FROM finished WHERE NOT sound)
