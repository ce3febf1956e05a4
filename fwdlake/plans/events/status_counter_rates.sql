-- uses: load_status_series
WITH samples AS (
    SELECT status_time, timestamp_ns, [cumulative_issuances, cumulative_updates, cumulative_late_occurrences] AS now
    FROM load_status_series
    QUALIFY row_number() OVER (PARTITION BY timestamp_ns ORDER BY file_name, line_no) = 1
), steps AS (
    SELECT *, [now[k] - if(now[k] < before[k], 0, before[k]) FOR k IN [1, 2, 3]] AS gains
    FROM (SELECT *, lag(now) OVER (ORDER BY timestamp_ns) AS before,
                 timestamp_ns - lag(timestamp_ns) OVER (ORDER BY timestamp_ns) AS length_ns
          FROM samples)
    WHERE length_ns IS NOT NULL
)
SELECT @hour(status_time) AS hour_start, count(*) AS step_count, count(*) FILTER (now[1] < before[1]) AS resets,
       sum(gains[1])::BIGINT AS issuances, sum(gains[2])::BIGINT AS updates, sum(gains[3])::BIGINT AS late_occurrences,
       sum(gains[1]) / (sum(length_ns) / 1e9) AS issuances_per_second
FROM steps
GROUP BY ALL
