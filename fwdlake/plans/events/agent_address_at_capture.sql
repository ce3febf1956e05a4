-- uses: joined, spans
SELECT file_path, row_pos, joined.agent_id, capture_time,
       CASE WHEN first_instant IS NULL THEN 'unknown' WHEN agent_address IS NULL THEN 'disconnected' ELSE 'connected' END AS status,
       agent_address AS source_address
FROM joined LEFT JOIN spans ON spans.agent_id = joined.agent_id AND capture_time BETWEEN first_instant AND last_instant
