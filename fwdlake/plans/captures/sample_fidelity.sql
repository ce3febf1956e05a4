-- uses: timed
WITH percents AS (SELECT unnest([1, 5, 25, 50, 100]) AS sample_percent),
sampled AS (SELECT * FROM percents LEFT JOIN timed ON @bucket('42:' || pd_id) < sample_percent * 10000)
SELECT *, links / nullif(max(links) OVER (), 0) AS link_share
FROM (SELECT sample_percent, count(pd_id) AS observations, count(DISTINCT pd_id) AS directives,
             len(list_distinct(list(near_addr) || list(far_addr))) AS addresses,
             count(DISTINCT (near_addr, far_addr)) FILTER (near_addr <> far_addr) AS links
      FROM sampled GROUP BY sample_percent)
