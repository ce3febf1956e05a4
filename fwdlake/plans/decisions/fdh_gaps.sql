-- uses: compute_fdhs
SELECT agent_id, ip_version, near_addr, destination_addr, gap_start, capture_time AS gap_end,
       (epoch_us(capture_time) - epoch_us(gap_start)) // 1000000 AS gap_s, far_before, far_addr AS far_after,
       far_before <> far_addr AS changed
FROM (SELECT *, lag(capture_time) OVER history AS gap_start, lag(far_addr) OVER history AS far_before
      FROM compute_fdhs
      WINDOW history AS (PARTITION BY agent_id, ip_version, near_addr, destination_addr
                         ORDER BY capture_time, pd_id, far_addr NULLS FIRST))
WHERE capture_time > gap_start + INTERVAL 7200 SECOND
