-- uses: inserted
SELECT *, @family(destination_address) AS ip_version
FROM (SELECT file_name, line_no, item_no, @json_integer(item -> 'probing_directive_id') AS probing_directive_id,
             @json_string(item -> 'agent_id') AS agent_id, try_cast(@json_integer(item -> 'protocol') AS SMALLINT) AS protocol,
             @ip_digits(destination) AS destination_address,
             try_cast(@json_integer(item -> 'near_ttl') AS SMALLINT) AS near_ttl
      FROM (SELECT *, @json_string(item -> 'destination_address') AS destination FROM inserted))
