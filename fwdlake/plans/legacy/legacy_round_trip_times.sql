SELECT probing_directive_id, side, count(*) AS replies, count(*) - count(rtt) AS untimed, count(*) FILTER (rtt < 0) AS negative,
       avg(rtt) FILTER (rtt >= 0) AS mean_rtt_s, (max(rtt) FILTER (rtt >= 0))::INTEGER AS max_rtt_s
FROM (SELECT probing_directive_id, 'near' AS side,
             nullif((time_deltas >> 6) & 63, 63) - nullif((time_deltas >> 12) & 63, 63) AS rtt
      FROM legacy_captures WHERE octet_length(near_reply_address) > 0
      UNION ALL
      SELECT probing_directive_id, 'far', nullif((time_deltas >> 18) & 63, 63) - nullif((time_deltas >> 24) & 63, 63)
      FROM legacy_captures WHERE octet_length(far_reply_address) > 0)
GROUP BY ALL
