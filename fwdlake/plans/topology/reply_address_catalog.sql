-- uses: timed
SELECT address, @ip_text(address) AS address_text, @family(address) AS ip_version, * EXCLUDE (address)
FROM (SELECT address, count(*) FILTER (near) AS near_rows, count(*) FILTER (NOT near) AS far_rows,
             count(DISTINCT pd_id) AS directives, min(capture_time) AS first_seen, max(capture_time) AS last_seen
      FROM (SELECT pd_id, capture_time, unnest([near_addr, far_addr]) AS address, unnest([true, false]) AS near FROM timed)
      WHERE address IS NOT NULL
      GROUP BY address)
