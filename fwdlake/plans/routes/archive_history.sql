-- uses: load_prefix_origins
WITH entries AS (
    SELECT 'snapshot' AS kind, snapshot_time AS taken_at, name, status AS value FROM vm_listings
    UNION ALL SELECT 'dump', dump_date::TIMESTAMPTZ, cidr, asn::VARCHAR FROM load_prefix_origins
), takes AS (
    SELECT *, lag(taken_at) OVER (PARTITION BY kind ORDER BY taken_at) AS earlier
    FROM (SELECT 'snapshot' AS kind, snapshot_time AS taken_at, count(*) AS row_count FROM vm_listings GROUP BY ALL
          UNION ALL SELECT 'dump', dump_date::TIMESTAMPTZ, count(*) FROM rib_lines GROUP BY ALL)
), compared AS (
    SELECT kind, taken_at, new.value AS new, old.value AS old
    FROM entries new
    FULL JOIN (SELECT t.kind, t.taken_at, name, value FROM takes t JOIN entries e ON e.kind = t.kind AND e.taken_at = earlier) old
         USING (kind, taken_at, name)
)
SELECT kind, taken_at, row_count, count(new) AS entries,
       if(earlier IS NULL, NULL, count(new) FILTER (old IS NULL)) AS added,
       if(earlier IS NULL, NULL, count(old) FILTER (new IS NULL)) AS removed,
       if(earlier IS NULL, NULL, count(*) FILTER (old <> new)) AS changed
FROM takes LEFT JOIN compared USING (kind, taken_at)
GROUP BY kind, taken_at, row_count, earlier
