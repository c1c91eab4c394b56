-- uses: surge_analysis
SELECT day_of_week, ['Mon','Tue','Wed','Thu','Fri','Sat','Sun'][day_of_week] AS day_label,
  hour_of_day, trip_count, demand_index
FROM surge_analysis WHERE corridor_id = '1'
