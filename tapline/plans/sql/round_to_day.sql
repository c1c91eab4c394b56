-- uses: clean_taps
SELECT transaction_id, CAST(CAST(tap_in_time + INTERVAL 12 HOUR AS DATE) AS TIMESTAMP) AS tap_in_day FROM clean_taps
