-- uses: joined
SELECT * EXCLUDE (delays), delays[ceil(0.50 * measured)::BIGINT] AS p50_s, delays[ceil(0.90 * measured)::BIGINT] AS p90_s,
       delays[ceil(0.99 * measured)::BIGINT] AS p99_s, p99_s = 255 AS p99_is_bound
FROM (SELECT agent_id, @hour(capture_time) AS hour_start, count(*) AS observations, count(fie_transit_s) AS measured,
             count(*) FILTER (fie_transit_s = 255) AS saturated,
             list(fie_transit_s::INTEGER ORDER BY fie_transit_s NULLS LAST) AS delays
      FROM joined GROUP BY ALL)
