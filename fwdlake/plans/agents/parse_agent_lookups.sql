WITH settings AS (
    SELECT snapshot_time, name, map(list(key), list(value)) AS said
    FROM (SELECT snapshot_time, name, split_part(entry, '=', 1) AS key, arg_max(entry[instr(entry, '=') + 1:], place) AS raw,
                 nullif(@stripped(raw), '') AS value
          FROM (SELECT *, @stripped(line) AS entry
                FROM (SELECT snapshot_time, name, unnest(string_split(lookup_output, chr(10))) AS line,
                             generate_subscripts(string_split(lookup_output, chr(10)), 1) AS place
                      FROM vm_listings WHERE status = 'RUNNING' AND lookup_error IS NULL))
          WHERE contains(entry, '=')
          GROUP BY snapshot_time, name, key)
    GROUP BY ALL
    HAVING bool_or(key = 'service')
)
SELECT snapshot_time, name AS agent_id, said['image'] AS agent_image,
       CASE WHEN said['image'] IS NOT NULL
            THEN [d[instr(d, '@') + 1:] FOR d IN string_split(said['digests'], ',') IF contains(d, '@')][1] END AS agent_image_digest,
       said['state'] AS agent_container_state, said['status'] AS agent_container_status,
       CASE WHEN said['started'] >= '0002' THEN @rfc3339(said['started']) END AS agent_container_started_time,
       said['service'] AS agent_service_state, @uint32(said['restarts']) AS agent_service_restarts,
       CASE WHEN status <> 'RUNNING' THEN 'VM is ' || status WHEN lookup_error IS NOT NULL THEN lookup_error
            WHEN lookup_output IS NULL THEN NULL WHEN said IS NULL THEN 'unexpected output'
            WHEN said['image'] IS NULL THEN 'no container' END AS version_error,
       coalesce(said['service'] = 'active' AND said['state'] = 'running', false) AS healthy
FROM vm_listings LEFT JOIN settings USING (snapshot_time, name)
WHERE name <> 'hub-server'
