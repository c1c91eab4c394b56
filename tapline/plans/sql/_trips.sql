-- uses: clean_taps
SELECT *,
  CAST(tap_in_time AS DATE) AS trip_date,
  CAST(hour(tap_in_time) AS BIGINT) AS hour_of_day,
  CAST(isodow(tap_in_time) AS BIGINT) AS day_of_week,
  CASE WHEN has_tap_out AND tap_out_time IS NOT NULL
       THEN CAST(date_diff('minute', tap_in_time, tap_out_time) AS BIGINT) END AS duration_min,
  CASE WHEN has_tap_out AND tap_in_lat IS NOT NULL AND tap_in_lon IS NOT NULL
            AND tap_out_lat IS NOT NULL AND tap_out_lon IS NOT NULL
       THEN round(2 * 6371 * asin(least(1.0, sqrt(
              pow(sin(radians(tap_out_lat - tap_in_lat) / 2), 2)
              + cos(radians(tap_in_lat)) * cos(radians(tap_out_lat))
                * pow(sin(radians(tap_out_lon - tap_in_lon) / 2), 2)))), 3) END AS distance_km,
  has_tap_out AND tap_in_lat IS NOT NULL AND tap_out_lat IS NOT NULL AS is_complete_trip
FROM clean_taps
