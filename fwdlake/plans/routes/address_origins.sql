-- uses: timed, known, networks
WITH addresses AS (
    SELECT address, @ip_bits(address) AS address_bits, @family(address) AS address_family
    FROM (SELECT near_addr AS address FROM timed UNION SELECT far_addr FROM timed UNION SELECT destination_addr FROM known)
    WHERE address IS NOT NULL
)
SELECT address, cidr, coalesce(asn, 0) AS asn
FROM addresses
LEFT JOIN (SELECT * FROM networks WHERE dump_date = (SELECT max(dump_date) FROM rib_lines))
       ON ip_version = address_family AND starts_with(address_bits, bits)
QUALIFY row_number() OVER (PARTITION BY address ORDER BY length(bits) DESC, cidr) = 1
