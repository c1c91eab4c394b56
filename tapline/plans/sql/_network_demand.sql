-- uses: surge_analysis
SELECT day_of_week,
  ['Mon','Tue','Wed','Thu','Fri','Sat','Sun'][day_of_week] AS day_label,
  hour_of_day, trip_count,
  trip_count / avg(trip_count) OVER () AS demand_index
FROM (SELECT day_of_week, hour_of_day, CAST(sum(trip_count) AS BIGINT) AS trip_count
      FROM surge_analysis GROUP BY day_of_week, hour_of_day)
