-- uses: parsed_lines
SELECT file_name, line_no, pd_id, coalesce(fault, 'id') AS reason
FROM parsed_lines
WHERE NOT blank AND (fault IS NOT NULL OR pd_id >= 4294967295)
