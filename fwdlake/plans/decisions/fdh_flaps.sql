-- uses: fdh_runs
SELECT agent_id, ip_version, near_addr, destination_addr, home_addr, far_addr AS away_addr, count(*) AS flaps,
       sum(away_us // 1000000)::BIGINT AS away_s, min(run_start) AS first_flap, max(run_start) AS last_flap
FROM (SELECT *, lag(far_addr) OVER history AS home_addr, lead(far_addr) OVER history AS next_addr,
             epoch_us(lead(run_start) OVER history) - epoch_us(run_start) AS away_us
      FROM fdh_runs
      WINDOW history AS (PARTITION BY agent_id, ip_version, near_addr, destination_addr ORDER BY run_no))
WHERE home_addr = next_addr AND away_us <= 3600000000
GROUP BY ALL
