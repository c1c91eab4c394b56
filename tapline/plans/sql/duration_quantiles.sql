-- uses: trips
SELECT corridor_id, count(duration_min) AS trips_with_duration,
  quantile_cont(CAST(duration_min AS DOUBLE), 0.5) AS median_duration_min,
  quantile_cont(CAST(duration_min AS DOUBLE), 0.9) AS p90_duration_min
FROM trips GROUP BY corridor_id
