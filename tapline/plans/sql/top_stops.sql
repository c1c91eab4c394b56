-- uses: stop_performance
SELECT CAST(row_number() OVER (ORDER BY performance_score DESC NULLS LAST, stop_id, stop_name, lat, lon) AS INTEGER) AS rank,
  stop_id, stop_name, lat, lon, total_boardings, performance_score
FROM stop_performance ORDER BY performance_score DESC NULLS LAST, stop_id, stop_name, lat, lon LIMIT 200
