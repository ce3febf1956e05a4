-- uses: accepted
SELECT * FROM accepted
WHERE file_end > TIMESTAMPTZ '2025-03-10 04:00:00.5+00' AND file_start < TIMESTAMPTZ '2025-03-11 16:10:00+00'
