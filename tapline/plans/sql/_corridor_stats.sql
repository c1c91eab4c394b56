-- uses: trips
SELECT corridor_id,
  max(corridor_name) AS corridor_name,
  count(*) AS total_trips,
  count_if(is_complete_trip) AS complete_trips,
  round(100.0 * count_if(is_complete_trip) / count(*), 2) AS completion_rate_pct,
  count(DISTINCT trip_date) AS active_days,
  count(DISTINCT card_id) AS unique_riders,
  sum(pay_amount) AS total_revenue,
  round(CAST(sum(CAST(round(distance_km * 1000) AS BIGINT)) AS DOUBLE) / count(distance_km)) / 1000.0 AS avg_distance_km,
  round(avg(duration_min), 1) AS avg_duration_min
FROM trips GROUP BY corridor_id
