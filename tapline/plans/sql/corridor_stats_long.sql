-- uses: corridor_stats
SELECT corridor_id, field_name, value FROM (
  SELECT corridor_id,
    CAST(total_trips AS DOUBLE) AS total_trips, CAST(complete_trips AS DOUBLE) AS complete_trips,
    completion_rate_pct, CAST(active_days AS DOUBLE) AS active_days, CAST(unique_riders AS DOUBLE) AS unique_riders,
    total_revenue, avg_distance_km, avg_duration_min
  FROM corridor_stats
) UNPIVOT INCLUDE NULLS (value FOR field_name IN (total_trips, complete_trips, completion_rate_pct, active_days,
                                                 unique_riders, total_revenue, avg_distance_km, avg_duration_min))
