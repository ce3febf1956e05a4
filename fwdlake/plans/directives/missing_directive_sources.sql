-- uses: known, directive_rejects
SELECT coalesce(source, '') AS file_name, count(DISTINCT pd_id) AS directives, count(*) AS observations,
       CASE WHEN source IS NULL THEN 'unknown'
            WHEN source IN (SELECT file_name FROM directive_rejects) THEN 'refused' ELSE 'loadable' END AS status
FROM captures
LEFT JOIN (SELECT pd_id, min(file_name) AS source FROM parsed_lines WHERE NOT blank GROUP BY pd_id) USING (pd_id)
WHERE pd_id NOT IN (SELECT pd_id FROM known)
GROUP BY source
