-- uses: stop_performance
SELECT stop_id, stop_name, lat, lon, total_boardings,
  percent_rank() OVER (ORDER BY total_boardings) AS boardings_pct,
  percent_rank() OVER (ORDER BY coalesce(total_revenue, 0)) AS revenue_pct
FROM stop_performance
