-- uses: listed, joined
SELECT *, handles = covered_handles AS complete
FROM (SELECT list_name, count(DISTINCT pd_id) AS listed_ids,
             count(DISTINCT pd_id) FILTER (pd_id NOT IN (SELECT pd_id FROM known)) AS unknown_ids,
             (SELECT count(DISTINCT (near_wide, destination_addr)) FROM joined) AS handles,
             count(DISTINCT (near_wide, destination_addr)) FILTER (destination_addr IS NOT NULL) AS covered_handles
      FROM listed LEFT JOIN joined USING (pd_id)
      GROUP BY list_name)
