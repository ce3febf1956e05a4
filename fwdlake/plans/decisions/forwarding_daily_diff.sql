-- uses: compute_fdhs
WITH sets AS (
    SELECT @day(capture_time) AS diff_date, agent_id, ip_version, near_addr, destination_addr, list(DISTINCT far_addr) AS hops
    FROM compute_fdhs WHERE far_addr IS NOT NULL GROUP BY ALL
), paired AS (
    SELECT diff_date, agent_id, ip_version, near_addr, destination_addr,
           coalesce(later.hops, []) AS now, coalesce(earlier.hops, []) AS before
    FROM sets later
    FULL JOIN (SELECT * REPLACE (diff_date + 1 AS diff_date) FROM sets) earlier
         USING (diff_date, agent_id, ip_version, near_addr, destination_addr)
)
SELECT * EXCLUDE (now, before), CASE WHEN before = [] THEN 'appeared' WHEN now = [] THEN 'vanished' ELSE 'changed' END AS kind,
       list_sort([hop FOR hop IN now IF NOT list_contains(before, hop)]) AS added,
       list_sort([hop FOR hop IN before IF NOT list_contains(now, hop)]) AS removed, len(list_intersect(now, before)) AS kept
FROM paired
WHERE list_sort(now) <> list_sort(before)
  AND diff_date IN (SELECT diff_date FROM sets) AND diff_date - 1 IN (SELECT diff_date FROM sets)
