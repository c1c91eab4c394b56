-- uses: trips
SELECT tap_in_stop_id AS origin_stop_id, tap_out_stop_id AS destination_stop_id,
  count(*) AS trips, count(DISTINCT card_id) AS unique_riders,
  round(avg(duration_min), 1) AS avg_duration_min, round(CAST(sum(CAST(round(distance_km * 1000) AS BIGINT)) AS DOUBLE) / count(distance_km)) / 1000.0 AS avg_distance_km
FROM trips WHERE has_tap_out AND tap_in_stop_id IS NOT NULL
GROUP BY tap_in_stop_id, tap_out_stop_id
