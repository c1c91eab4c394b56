-- uses: trips
SELECT corridor_id, corridor_name, day_of_week, hour_of_day, trip_count, unique_riders,
  round(trip_count / avg(trip_count) OVER (PARTITION BY corridor_id), 3) AS demand_index
FROM (
  SELECT corridor_id, day_of_week, hour_of_day, max(corridor_name) AS corridor_name,
    count(*) AS trip_count, count(DISTINCT card_id) AS unique_riders
  FROM trips GROUP BY corridor_id, day_of_week, hour_of_day
)
