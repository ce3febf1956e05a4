-- uses: directive_rejects
SELECT file_name, pd_id, agent_id, @family(destination_addr) AS ip_version, protocol, destination_addr, near_ttl,
       first_half_word, second_half_word, failed_line_no, reason
FROM parsed_lines
JOIN (SELECT file_name, min(line_no) AS failed_line_no, arg_min(reason, line_no) AS reason
      FROM directive_rejects GROUP BY file_name) USING (file_name)
WHERE NOT blank AND line_no < failed_line_no
