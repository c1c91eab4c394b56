-- uses: trips
WITH ordered AS (
  SELECT *, coalesce(lead(transaction_id) OVER card_day, nullif(first_value(transaction_id) OVER card_day, transaction_id)) AS next_transaction_id
  FROM trips WINDOW card_day AS (PARTITION BY card_id, trip_date ORDER BY tap_in_time, transaction_id)
), served AS (
  SELECT corridor_id, tap_in_stop_id AS stop_id FROM trips UNION SELECT corridor_id, tap_out_stop_id FROM trips
), near AS (
  SELECT t.transaction_id, s.stop_id,
    2 * 6371 * asin(sqrt(pow(sin(radians(s.lat - n.tap_in_lat) / 2), 2)
      + cos(radians(n.tap_in_lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - n.tap_in_lon) / 2), 2))) AS km
  FROM ordered t JOIN trips n ON n.transaction_id = t.next_transaction_id
  JOIN served c ON c.corridor_id = t.corridor_id JOIN stops s ON s.stop_id = c.stop_id
  WHERE t.tap_out_stop_id IS NULL AND t.tap_out_time IS NULL AND s.stop_id IS DISTINCT FROM t.tap_in_stop_id
    AND (s.lat, s.lon) <> (0, 0) AND (n.tap_in_lat, n.tap_in_lon) <> (0, 0)
), nearest AS (
  SELECT transaction_id, arg_min(stop_id, (km, stop_id)) AS stop_id, min(km) AS km FROM near WHERE km <= 1 GROUP BY 1
)
SELECT t.transaction_id, t.corridor_id, t.next_transaction_id, n.stop_id AS inferred_stop_id, n.km AS walk_km
FROM ordered t LEFT JOIN nearest n USING (transaction_id)
WHERE t.tap_out_stop_id IS NULL AND t.tap_out_time IS NULL
