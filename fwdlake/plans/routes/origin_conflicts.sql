-- uses: networks
SELECT dump_date, cidr, asn, origins, votes / all_votes AS winner_share, parent_cidr, parent_asn
FROM (SELECT c.*, p.cidr AS parent_cidr, p.asn AS parent_asn
      FROM networks c
      LEFT JOIN networks p ON p.dump_date = c.dump_date AND p.ip_version = c.ip_version AND p.cidr NOT LIKE '%/0'
                          AND starts_with(c.bits, p.bits) AND c.bits <> p.bits
      QUALIFY row_number() OVER (PARTITION BY c.dump_date, c.cidr ORDER BY length(p.bits) DESC, p.cidr) = 1)
JOIN (SELECT dump_date, cidr, count(*) AS origins, sum(votes) AS all_votes FROM tallies GROUP BY ALL) USING (dump_date, cidr)
WHERE origins > 1 OR parent_asn <> asn
