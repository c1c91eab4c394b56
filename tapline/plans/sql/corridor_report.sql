-- uses: corridor_stats
SELECT corridor_id AS "Corridor", corridor_name AS "Name", total_trips AS "Trips",
  completion_rate_pct AS "Completion %", unique_riders AS "Riders", total_revenue AS "Revenue",
  avg_distance_km AS "Avg Distance (km)", avg_duration_min AS "Avg Duration (min)"
FROM corridor_stats
