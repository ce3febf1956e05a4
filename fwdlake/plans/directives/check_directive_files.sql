-- uses: load_directives
SELECT file_name, CASE WHEN first_bad_line IS NOT NULL THEN 'refused' WHEN directives IS NULL THEN 'empty' ELSE 'ok' END AS status,
       bad.* EXCLUDE (file_name), good.* EXCLUDE (file_name)
FROM (SELECT DISTINCT file_name FROM directive_lines)
LEFT JOIN (SELECT file_name, min(line_no) AS first_bad_line, arg_min(pd_id, line_no) AS first_bad_pd_id
           FROM directive_rejects GROUP BY file_name) bad USING (file_name)
LEFT JOIN (SELECT file_name, count(*) AS directives, count(DISTINCT agent_id) AS agents,
                  count(*) FILTER (ip_version = 4) AS ipv4, count(*) FILTER (ip_version = 6) AS ipv6,
                  count(*) FILTER (protocol = 1) AS icmp, count(*) FILTER (protocol = 17) AS udp,
                  count(*) FILTER (protocol = 58) AS icmpv6, min(pd_id) AS first_pd_id, max(pd_id) AS last_pd_id
           FROM load_directives GROUP BY file_name) good USING (file_name)
