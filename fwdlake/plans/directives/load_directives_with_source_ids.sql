-- uses: parsed_lines
SELECT file_name, line_no - 1 AS probing_directive_id,
       coalesce(@json_integer(j -> 'probing_directive_id'), 0) AS source_probing_directive_id, agent_id,
       coalesce(try_cast(@json_integer(j -> 'ip_version') AS SMALLINT), 0) AS ip_version, protocol,
       destination_addr AS destination_address, near_ttl
FROM parsed_lines
WHERE file_name NOT IN (SELECT file_name FROM parsed_lines WHERE blank OR fault IS NOT NULL)
