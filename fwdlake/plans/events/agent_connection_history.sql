-- uses: logged
SELECT agent_id, row_number() OVER history AS event_no, event_time AS valid_from, lead(event_time) OVER history AS valid_to,
       if(type = 'AgentConnectedEvent', address, NULL) AS agent_address
FROM (SELECT *, @ip_digits(host) AS address
      FROM (SELECT file_name, line_no, type, event_time, @json_string(j -> 'agent_id') AS agent_id,
                   regexp_replace(@json_string(j -> 'remote_address'), '^\[(.*)\]:\d+$|^([^:]*):\d+$', '\1\2') AS host
            FROM logged
            WHERE type IN ('AgentConnectedEvent', 'AgentDisconnectedEvent')))
WHERE agent_id IS NOT NULL AND event_time IS NOT NULL AND (type = 'AgentDisconnectedEvent' OR address IS NOT NULL)
WINDOW history AS (PARTITION BY agent_id ORDER BY event_time, file_name, line_no)
