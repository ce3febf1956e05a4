-- uses: joined
SELECT agent_id, to_timestamp((floor(epoch(capture_time) / 300) - back) * 300) AS window_start, count(*) AS observations,
       count(near_addr) AS near_replies, count(far_addr) AS far_replies, max(fie_transit_s) AS max_transit_s
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM joined)
GROUP BY ALL
