-- uses: trips
SELECT transaction_id, d AS distance_mi, d * 1.60934 AS distance_km FROM (
  SELECT transaction_id,
    2 * 3961 * asin(sqrt(CASE WHEN a > 1 THEN 1.0 ELSE a END)) AS d
  FROM (
    SELECT transaction_id,
      pow(sin(radians(tap_out_lat - tap_in_lat) / 2), 2)
      + cos(radians(tap_in_lat)) * cos(radians(tap_out_lat)) * pow(sin(radians(tap_out_lon - tap_in_lon) / 2), 2) AS a
    FROM trips
  )
)
