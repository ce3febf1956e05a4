-- uses: select_cover_directives
SELECT if(grouping(known.agent_id) = 1, 'total', 'agent') AS scope, coalesce(known.agent_id, '') AS agent_id,
       count(*) AS all_pds, count(covered_fdhs) AS selected_pds, 100 * selected_pds / nullif(all_pds, 0) AS selected_pct,
       count(*) FILTER (likely_null_near) AS likely_null_near_pds, coalesce(sum(covered_fdhs), 0)::BIGINT AS covered_fdhs
FROM known LEFT JOIN select_cover_directives USING (pd_id)
GROUP BY ROLLUP (known.agent_id)
