-- uses: inserted
SELECT 'directives' AS source, pd_id, count(*) AS copies,
       count(DISTINCT (agent_id, protocol, destination_addr, near_ttl)) AS variants
FROM directives GROUP BY pd_id HAVING count(*) > 1
UNION ALL
SELECT 'event_log', pd_id, count(*), count(DISTINCT written)
FROM (SELECT @json_integer(item -> 'probing_directive_id') AS pd_id,
             [coalesce(json_extract(item, name)::VARCHAR, 'null')
              FOR name IN ['agent_id', 'protocol', 'destination_address', 'near_ttl']] AS written
      FROM inserted)
WHERE pd_id IS NOT NULL GROUP BY pd_id HAVING count(*) > 1
