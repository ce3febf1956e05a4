SELECT dump_date, cidr, asn, count(*) AS votes
FROM (SELECT dump_date, cidr, @uint32(origin) AS asn
      FROM (SELECT dump_date, split_part(line, '|', 6) AS cidr,
                   regexp_extract(split_part(line, '|', 7), '([^ ]+) *$', 1) AS origin
            FROM rib_lines))
WHERE cidr <> '' AND asn IS NOT NULL
GROUP BY ALL
