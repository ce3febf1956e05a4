-- uses: finished
SELECT file_path, folder, previous_path, if(interval_start > previous_end, 'gap', 'overlap') AS kind, previous_end,
       interval_start AS next_start, abs(epoch_us(interval_start) - epoch_us(previous_end)) // 1000000 AS seconds_apart
FROM (SELECT *, lag(file_path) OVER files AS previous_path, lag(interval_end) OVER files AS previous_end
      FROM finished WHERE sound
      WINDOW files AS (PARTITION BY folder ORDER BY interval_start, file_path))
WHERE interval_start <> previous_end
