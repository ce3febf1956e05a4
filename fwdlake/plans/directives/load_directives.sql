-- uses: directive_rejects
SELECT file_name, pd_id, agent_id, @family(destination_addr) AS ip_version, protocol, destination_addr, near_ttl,
       first_half_word, second_half_word
FROM parsed_lines
WHERE NOT blank AND file_name NOT IN (SELECT file_name FROM directive_rejects)
