-- uses: network_demand
SELECT CAST(row_number() OVER (ORDER BY demand_index DESC, day_of_week, hour_of_day) AS INTEGER) AS rank,
  day_label, hour_of_day, trip_count, demand_index
FROM network_demand ORDER BY demand_index DESC, day_of_week, hour_of_day LIMIT 10
