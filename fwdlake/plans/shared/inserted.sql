-- uses: logged
SELECT *
FROM (SELECT file_name, line_no, (generate_subscripts(items, 1) - 1)::INTEGER AS item_no, unnest(items) AS item
      FROM (SELECT *, j -> '$.pds[*]' AS items FROM logged WHERE type = 'PDBulkInsertionEvent'))
WHERE json_type(item) = 'OBJECT'
