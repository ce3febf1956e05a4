-- uses: merge_captures
WITH grids AS (
    SELECT folder, epoch(min(file_start)) AS origin, min(interval_seconds) AS seconds
    FROM mergeable
    GROUP BY folder
    HAVING count(DISTINCT interval_seconds) = 1 AND count(DISTINCT epoch(file_start) % interval_seconds) = 1
), expected AS (
    SELECT folder, floor((epoch(file_start) - origin) / seconds)::BIGINT AS segment, count(row_pos) AS n
    FROM mergeable JOIN grids USING (folder) LEFT JOIN captures USING (file_path)
    GROUP BY ALL
), placed AS (
    SELECT *, floor((capture_time - floor(origin)) / seconds)::BIGINT AS segment FROM merge_captures JOIN grids USING (folder)
), actual AS (
    SELECT r.folder, r.segment, count(*) AS n, count(*) FILTER (p.segment > r.segment) AS backward,
           count(*) FILTER (p.segment = r.segment AND (p.pd_id, p.capture_time) > (r.pd_id, r.capture_time)) AS unsorted
    FROM placed r LEFT JOIN placed p ON p.folder = r.folder AND p.row_no = r.row_no - 1
    GROUP BY ALL
)
SELECT folder, segment, coalesce(expected.n, 0) AS expected_rows, coalesce(actual.n, 0) AS actual_rows,
       coalesce(backward, 0) AS backward_steps, coalesce(unsorted, 0) AS unsorted_rows,
       expected_rows = actual_rows AND backward_steps = 0 AND unsorted_rows = 0 AS ok
FROM expected FULL JOIN actual USING (folder, segment)
