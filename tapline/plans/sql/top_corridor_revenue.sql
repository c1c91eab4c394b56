-- uses: corridor_stats
SELECT CAST(row_number() OVER (ORDER BY total_trips DESC, corridor_id) AS INTEGER) AS rank,
  corridor_id, total_trips, total_revenue
FROM corridor_stats ORDER BY total_trips DESC, corridor_id LIMIT 15
