-- uses: joined
SELECT *, observations >= 10 AND loss_permille - usual_permille > greatest(200, 5 * spread_permille) AS anomalous
FROM (SELECT *, quantile_disc(abs(loss_permille - usual_permille), 0.5) OVER (PARTITION BY agent_id) AS spread_permille
      FROM (SELECT *, quantile_disc(loss_permille, 0.5) OVER (PARTITION BY agent_id) AS usual_permille
            FROM (SELECT agent_id, @hour(capture_time) AS hour_start, count(*) AS observations,
                         (1000 * (count(*) - count(near_addr)) // count(*))::INTEGER AS loss_permille
                  FROM joined GROUP BY ALL)))
