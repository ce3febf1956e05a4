-- uses: linked, address_origins
WITH neighbours AS (
    SELECT DISTINCT unnest([list_sort([path[k], path[k + 1]]) FOR k IN range(1, len(path))]) AS pair
    FROM (SELECT [@uint32(element) FOR element IN regexp_extract_all(split_part(line, '|', 7), '[^ ]+')] AS path
          FROM rib_lines WHERE dump_date = (SELECT max(dump_date) FROM rib_lines))
)
SELECT a.asn AS near_asn, b.asn AS far_asn, count(DISTINCT (near_addr, far_addr)) AS links, count(*) AS observations,
       pair IS NOT NULL AS in_routes
FROM linked
JOIN address_origins a ON a.address = near_addr
JOIN address_origins b ON b.address = far_addr
LEFT JOIN neighbours ON pair = list_sort([a.asn, b.asn])
WHERE a.asn <> b.asn AND a.asn <> 0 AND b.asn <> 0
GROUP BY ALL
