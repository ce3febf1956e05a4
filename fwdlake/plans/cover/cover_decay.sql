-- uses: joined
WITH dated AS (SELECT *, @day(capture_time) = min(@day(capture_time)) OVER () AS early FROM joined),
chosen AS (
    SELECT concat(near_wide, '>', destination_addr) AS handle, pd_id
    FROM dated WHERE early
    GROUP BY near_wide, destination_addr, pd_id
    QUALIFY row_number() OVER (PARTITION BY near_wide, destination_addr
                               ORDER BY count(*) DESC, count(far_wide) > 0 DESC, md5(pd_id::VARCHAR) DESC) = 1
)
SELECT to_timestamp(floor(epoch(capture_time) / 21600) * 21600) AS window_start, count(DISTINCT handle) AS handles,
       count(DISTINCT handle) FILTER (pd_id IN (SELECT pd_id FROM chosen)) AS covered_handles,
       count(DISTINCT handle) FILTER (handle NOT IN (SELECT handle FROM chosen)) AS new_handles
FROM (SELECT *, concat(near_wide, '>', destination_addr) AS handle FROM dated WHERE NOT early)
GROUP BY window_start
