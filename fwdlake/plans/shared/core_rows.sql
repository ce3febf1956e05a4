-- uses: core_files, timed
SELECT *, row_number() OVER (PARTITION BY folder ORDER BY file_start, file_path, row_pos) - 1 AS row_no,
       count(*) OVER (PARTITION BY folder) AS n
FROM timed JOIN core_files USING (file_path)
WHERE @bucket('0:' || pd_id) < 500000
  AND capture_time >= TIMESTAMPTZ '2025-03-10 04:00:00.5+00' AND capture_time < TIMESTAMPTZ '2025-03-11 16:10:00+00'
