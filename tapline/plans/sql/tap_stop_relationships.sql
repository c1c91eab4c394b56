-- uses: clean_taps
SELECT transaction_id, tap_in_stop_id FROM clean_taps c
WHERE tap_in_stop_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stops s WHERE s.stop_id = c.tap_in_stop_id)
