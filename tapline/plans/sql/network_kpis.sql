-- uses: daily_ridership, corridor_stats, trips
SELECT
  (SELECT CAST(sum(total_trips) AS BIGINT) FROM daily_ridership) AS total_trips,
  (SELECT coalesce(sum(total_revenue), 0.0) FROM daily_ridership) AS total_revenue,
  (SELECT count(*) FROM corridor_stats) AS corridor_count,
  (SELECT CAST(sum(unique_riders) AS BIGINT) FROM daily_ridership) AS rider_corridor_days,
  (SELECT count(DISTINCT card_id) FROM trips) AS unique_riders
