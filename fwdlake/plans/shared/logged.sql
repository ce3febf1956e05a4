SELECT *, @rfc3339(written_time) AS event_time
FROM (SELECT *, @json_string(j -> 'type') AS type, @json_string(j -> 'timestamp') AS written_time
      FROM (SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line::JSON END AS j FROM event_lines))
