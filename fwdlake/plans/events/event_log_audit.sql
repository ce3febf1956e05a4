-- uses: logged
SELECT file_name,
       CASE WHEN regexp_full_match(line, '[ \t\r]*') THEN 'blank' WHEN j IS NULL THEN 'malformed'
            WHEN type IS NULL THEN 'untyped' ELSE 'typed' END AS state,
       coalesce(type, '') AS event_type, count(*) AS line_count, count(*) - count(DISTINCT line) AS repeated_lines,
       min(line_no) AS first_line_no, min(event_time) AS first_time, max(event_time) AS last_time
FROM logged
GROUP BY ALL
