-- uses: parse_agent_lookups
SELECT agent_id, min(snapshot_time) AS valid_from,
       lead(min(snapshot_time)) OVER (PARTITION BY agent_id ORDER BY min(snapshot_time)) AS valid_to,
       agent_image, agent_image_digest, count(*) AS snapshots
FROM (SELECT *, row_number() OVER (PARTITION BY agent_id ORDER BY snapshot_time)
                - row_number() OVER (PARTITION BY agent_id, agent_image, agent_image_digest ORDER BY snapshot_time) AS island
      FROM parse_agent_lookups WHERE agent_image IS NOT NULL)
GROUP BY agent_id, agent_image, agent_image_digest, island
