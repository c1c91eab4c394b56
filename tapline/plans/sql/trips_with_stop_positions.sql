-- uses: clean_taps
SELECT c.transaction_id, c.tap_in_stop_id, c.tap_in_lat, c.tap_in_lon,
  s.lat AS tap_in_stop_lat, s.lon AS tap_in_stop_lon
FROM clean_taps c LEFT JOIN stops s ON c.tap_in_stop_id = s.stop_id
