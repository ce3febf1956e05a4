SELECT *, interval_start + to_seconds(interval_seconds) AS interval_end,
       coalesce(format = '2a' AND interval_start IS NOT NULL AND interval_seconds > 0, false) AS sound
FROM capture_files
WHERE file_name LIKE 'fies2a-%.parquet'
