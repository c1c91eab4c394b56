-- uses: corridor_stats
SELECT corridor_id,
  CAST(coalesce(total_trips, 0) - coalesce(complete_trips, 0) AS BIGINT) AS incomplete_trips,
  total_revenue / nullif(total_trips, 0) AS revenue_per_trip,
  total_revenue / nullif(unique_riders, 0) AS revenue_per_rider
FROM corridor_stats
