-- uses: joined
WITH replies AS (
    SELECT *, epoch_us(capture_time) AS t,
           concat_ws(' ', agent_id, destination_addr, protocol, first_half_word, second_half_word) AS flow
    FROM joined
), partnered AS (
    SELECT a.agent_id, a.near_ttl, a.far_addr, b.near_addr
    FROM replies a
    LEFT JOIN (SELECT DISTINCT flow, near_ttl, t, near_addr FROM replies WHERE near_addr IS NOT NULL) b
           ON b.flow = a.flow AND b.near_ttl = a.near_ttl + 1 AND b.t BETWEEN a.t - 300000000 AND a.t + 300000000
    WHERE a.far_addr IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY a.file_path, a.row_pos ORDER BY abs(b.t - a.t), b.t, b.near_addr) = 1
)
SELECT agent_id, near_ttl, count(*) AS far_rows, count(near_addr) AS paired_rows,
       count(*) FILTER (near_addr = far_addr) AS agreeing_rows
FROM partnered
GROUP BY ALL
