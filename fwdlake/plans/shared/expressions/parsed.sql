WITH opened AS (
    SELECT *, CASE WHEN json_valid(text) THEN lower(text)::JSON END AS j,
           CASE WHEN json_valid(text) THEN regexp_replace(text, '"agent_id"', '"agent_id"', 'i')::JSON -> 'agent_id' END AS agent
    FROM (SELECT *, @stripped(line) AS text FROM $1)
), typed AS (
    SELECT *, @json_string(agent) AS agent_id, @json_string(j -> 'destination_address') AS destination,
           @json_integer(j -> 'protocol') AS protocol,
           [j -> '$.next_header.icmp_next_header', j -> '$.next_header.icmpv6_next_header',
            j -> '$.next_header.udp_next_header'] AS headers
    FROM opened
), described AS (
    SELECT *, @ip_digits(destination) AS destination_addr, headers[list_position([1, 58, 17], protocol)] AS header,
           [headers[1] -> 'first_half_word', headers[1] -> 'second_half_word', headers[2] -> 'first_half_word',
            headers[2] -> 'second_half_word', headers[3] -> 'source_port', headers[3] -> 'destination_port'] AS words
    FROM typed
)
SELECT file_name, line_no, text = '' AS blank, j, agent_id, try_cast(protocol AS SMALLINT) AS protocol, destination_addr,
       first_id + count(*) FILTER (text <> '') OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS pd_id,
       coalesce(try_cast(j ->> 'near_ttl' AS SMALLINT), 0) AS near_ttl,
       coalesce(try_cast(header ->> if(protocol = 17, 'source_port', 'first_half_word') AS INTEGER), 0) AS first_half_word,
       coalesce(if(protocol = 17, try_cast(header ->> 'destination_port' AS INTEGER), 0), 0) AS second_half_word,
       CASE WHEN json_type(j) IS DISTINCT FROM 'OBJECT'
              OR json_type(j -> 'protocol') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
              OR json_type(agent) NOT IN ('NULL', 'VARCHAR')
              OR json_type(j -> 'destination_address') NOT IN ('NULL', 'VARCHAR')
              OR json_type(j -> 'near_ttl') NOT IN ('NULL', 'UBIGINT') OR try_cast(j ->> 'near_ttl' AS DOUBLE) > 255
              OR json_type(j -> 'next_header') NOT IN ('NULL', 'OBJECT')
              OR list_bool_or([json_type(h) NOT IN ('NULL', 'OBJECT') FOR h IN headers])
              OR list_bool_or([json_type(w) NOT IN ('NULL', 'UBIGINT') OR try_cast(w AS DOUBLE) > 65535 FOR w IN words])
            THEN 'json'
            WHEN coalesce(agent_id, '') = '' THEN 'agent'
            WHEN destination_addr IS NULL THEN 'address'
            WHEN json_type(header) IS DISTINCT FROM 'OBJECT' THEN 'protocol' END AS fault
FROM described
