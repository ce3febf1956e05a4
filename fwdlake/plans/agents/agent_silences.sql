-- uses: joined
SELECT *, (epoch_us(silence_end) - epoch_us(silence_start)) // 1000000 AS silence_s,
       (SELECT count(*) FROM joined
        WHERE joined.agent_id <> pauses.agent_id AND capture_time > silence_start AND capture_time < silence_end) AS other_rows
FROM (SELECT agent_id, lag(capture_time) OVER (PARTITION BY agent_id ORDER BY capture_time) AS silence_start,
             capture_time AS silence_end
      FROM joined
      QUALIFY silence_end > silence_start + INTERVAL 1800 SECOND) pauses
