-- uses: load_prefix_origins
WITH dates AS (
    SELECT dump_date, lag(dump_date) OVER (ORDER BY dump_date) AS previous_date
    FROM (SELECT DISTINCT dump_date FROM rib_lines)
    QUALIFY previous_date IS NOT NULL
)
SELECT dump_date, cidr, previous_date,
       CASE WHEN old_asn IS NULL THEN 'announced' WHEN new_asn IS NULL THEN 'withdrawn' ELSE 'moved' END AS kind, old_asn, new_asn
FROM (SELECT dates.*, cidr, asn AS old_asn FROM dates JOIN load_prefix_origins o ON o.dump_date = previous_date)
FULL JOIN (SELECT dates.*, cidr, asn AS new_asn FROM dates JOIN load_prefix_origins o ON o.dump_date = dates.dump_date)
     USING (dump_date, previous_date, cidr)
WHERE old_asn IS DISTINCT FROM new_asn
