-- uses: timed, known
SELECT count(*) AS observations, count(near_addr) AS near_rows, count(near_addr) FILTER (agent_id IS NULL) AS missing_pd_rows,
       count(DISTINCT pd_id) FILTER (agent_id IS NULL AND near_addr IS NOT NULL) AS missing_pd_ids,
       near_rows - missing_pd_rows AS expected_fdh_rows,
       (SELECT count(*) FROM known ANTI JOIN captures USING (pd_id)) AS unobserved_pds
FROM timed LEFT JOIN known USING (pd_id)
