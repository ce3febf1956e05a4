-- uses: export_legacy_lite
SELECT * REPLACE (to_timestamp(capture_timestamp) AS capture_timestamp) FROM export_legacy_lite
