-- uses: surge_analysis
SELECT corridor_id, day_of_week, hour_of_day, trip_count,
  CAST(rank() OVER (ORDER BY trip_count DESC) AS BIGINT) AS system_rank
FROM surge_analysis
