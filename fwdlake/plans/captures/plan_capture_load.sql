-- uses: core_rows
SELECT file_path, f.folder, count(row_no) AS matching_rows, count(*) FILTER (row_no < n // 4) AS skipped_rows,
       count(*) FILTER (row_no >= n // 4 AND row_no < n // 4 + n // 2) AS taken_rows,
       (SELECT count(DISTINCT pd_id) FROM core_rows WHERE core_rows.folder = f.folder) AS folder_directives
FROM core_files f LEFT JOIN core_rows r USING (file_path)
GROUP BY file_path, f.folder
