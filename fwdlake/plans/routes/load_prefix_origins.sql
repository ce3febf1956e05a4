-- uses: tallies
SELECT dump_date, cidr, if(contains(cidr, ':'), 6, 4)::SMALLINT AS ip_version, asn, votes
FROM tallies
QUALIFY row_number() OVER (PARTITION BY dump_date, cidr ORDER BY votes DESC, asn) = 1
