-- uses: trips, corridor_history
SELECT t.trip_date, h.fare_class, h.is_active, count(*) AS trips,
  count(DISTINCT t.card_id) AS unique_riders,
  sum(t.pay_amount) AS total_revenue,
  count(*) FILTER (t.pay_amount = 0) AS zero_fare_trips,
  count(*) FILTER (t.pay_amount IS NULL) AS unknown_fare_trips
FROM trips t LEFT JOIN corridor_history h
  ON t.corridor_id = h.corridor_id AND h.valid_from <= t.trip_date
  AND (h.valid_to IS NULL OR h.valid_to > t.trip_date)
GROUP BY ALL
