-- uses: clean_taps
SELECT transaction_id,
  tap_in_time - INTERVAL 7 HOUR AS tap_in_time_utc,
  tap_out_time - INTERVAL 7 HOUR AS tap_out_time_utc
FROM clean_taps
