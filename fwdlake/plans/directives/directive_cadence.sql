-- uses: timed, known
SELECT pd_id, agent_id, count(capture_time) AS active_seconds, min(capture_time) AS first_capture,
       max(capture_time) AS last_capture, quantile_disc(pause, 0.5) AS median_interval_s, max(pause) AS max_interval_s
FROM known
LEFT JOIN (SELECT *, (epoch_us(capture_time) - epoch_us(lag(capture_time) OVER (PARTITION BY pd_id ORDER BY capture_time)))
                         // 1000000 AS pause
           FROM (SELECT DISTINCT pd_id, capture_time FROM timed)) USING (pd_id)
GROUP BY ALL
