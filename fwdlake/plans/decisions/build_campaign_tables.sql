-- uses: known, load_directives, timed, accepted
WITH campaign AS (
    SELECT * FROM known
    UNION ALL
    (SELECT * EXCLUDE (file_name) FROM load_directives
     WHERE pd_id NOT IN (SELECT pd_id FROM known)
     QUALIFY row_number() OVER (PARTITION BY pd_id ORDER BY file_name) = 1)
)
SELECT agent_id, count(DISTINCT pd_id) AS directives, count(capture_time) AS observations, count(near_addr) AS fdh_rows,
       count(DISTINCT ip_version || near_addr || destination_addr) AS handles,
       min(capture_time) AS first_capture, max(capture_time) AS last_capture
FROM campaign LEFT JOIN (timed JOIN accepted USING (file_path)) USING (pd_id)
GROUP BY agent_id
