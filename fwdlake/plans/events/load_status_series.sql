-- uses: logged
WITH numbers AS (
    SELECT file_name, line_no, event_time, written_time,
           [coalesce(nullif(json_extract(j, name)::VARCHAR, 'null'), '0') FOR name IN [
               'current_pd_count', 'cumulative_insertions', 'cumulative_issuances', 'cumulative_updates',
               'distinct_impacted_addrs', 'pds_clamped_at_min', 'pds_clamped_at_max', 'pds_with_full_history',
               'update_channel_occupancy', 'insert_channel_occupancy', 'cumulative_late_occurrences']] AS whole,
           [coalesce(nullif(json_extract(j, name)::VARCHAR, 'null'), '0') FOR name IN [
               'aggregate_requested_rate', 'aggregate_period_between_issuances', 'realized_issuance_rate',
               'realized_update_rate', 'period_min', 'period_max']] AS reals
    FROM logged
    WHERE type = 'CurrentStatusEvent' AND year(@day(event_time)) BETWEEN 1970 AND 2261
)
SELECT file_name, line_no, event_time AS status_time,
       epoch_us(event_time) * 1000 + rpad(regexp_extract(written_time, '\.(\d+)', 1), 9, '0')[7:9]::BIGINT AS timestamp_ns,
       i[1] AS current_pd_count, i[2] AS cumulative_insertions, i[3] AS cumulative_issuances, i[4] AS cumulative_updates,
       r[1] AS aggregate_requested_rate, r[2] AS aggregate_period_between_issuances, r[3] AS realized_issuance_rate,
       r[4] AS realized_update_rate, i[5] AS distinct_impacted_addrs, r[5] AS period_min, r[6] AS period_max,
       i[6] AS pds_clamped_at_min, i[7] AS pds_clamped_at_max, i[8] AS pds_with_full_history,
       i[9] AS update_channel_occupancy, i[10] AS insert_channel_occupancy, i[11] AS cumulative_late_occurrences
FROM (SELECT *, [if(regexp_full_match(n, '-?\d+'), try_cast(n AS BIGINT), NULL) FOR n IN whole] AS i,
             [try_cast(n AS DOUBLE) FOR n IN reals] AS r
      FROM numbers)
WHERE list_count(i) + list_count(r) = 17
