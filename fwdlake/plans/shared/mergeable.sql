-- uses: accepted, capture_layout_check
SELECT * FROM accepted WHERE folder NOT IN (SELECT folder FROM capture_layout_check WHERE kind = 'overlap')
