-- uses: clean_taps
SELECT transaction_id, tap_in_time, tap_out_time FROM clean_taps WHERE NOT (tap_out_time > tap_in_time)
