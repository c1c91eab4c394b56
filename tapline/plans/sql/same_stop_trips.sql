-- uses: clean_taps
SELECT transaction_id, tap_in_stop_id, tap_out_stop_id FROM clean_taps
WHERE (tap_in_stop_id IS NOT NULL OR tap_out_stop_id IS NOT NULL)
  AND NOT (tap_in_stop_id IS NOT NULL AND tap_out_stop_id IS NOT NULL AND tap_in_stop_id <> tap_out_stop_id)
