-- uses: export_legacy_lite
SELECT * REPLACE (row_number() OVER (PARTITION BY sample_percent ORDER BY sequence_number) - 1 AS sequence_number)
FROM (SELECT unnest([1, 5, 25, 50, 100]) AS sample_percent)
JOIN export_legacy_lite ON @bucket('42:' || probing_directive_id) < sample_percent * 10000
