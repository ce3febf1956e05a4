-- uses: load_event_directives
SELECT * EXCLUDE (file_name, line_no, item_no)
FROM load_event_directives
QUALIFY row_number() OVER (PARTITION BY probing_directive_id ORDER BY file_name, line_no, item_no) = 1
