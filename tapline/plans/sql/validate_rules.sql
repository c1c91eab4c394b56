-- uses: clean_taps, trips, daily_ridership, corridor_stats, stop_performance, surge_analysis
SELECT table_name, rule, severity, CAST(failures AS BIGINT) AS failures,
  CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM (
  SELECT 'clean_taps' AS table_name, 'not_null_transaction_id' AS rule, 'error' AS severity, count(*) FILTER (WHERE transaction_id IS NULL) AS failures FROM clean_taps
  UNION ALL
  SELECT 'clean_taps' AS table_name, 'not_null_card_bank' AS rule, 'error' AS severity, count(*) FILTER (WHERE card_bank IS NULL) AS failures FROM clean_taps
  UNION ALL
  SELECT 'clean_taps' AS table_name, 'not_null_card_sex' AS rule, 'error' AS severity, count(*) FILTER (WHERE card_sex IS NULL) AS failures FROM clean_taps
  UNION ALL
  SELECT 'clean_taps' AS table_name, 'not_null_birth_year' AS rule, 'error' AS severity, count(*) FILTER (WHERE birth_year IS NULL) AS failures FROM clean_taps
  UNION ALL
  SELECT 'clean_taps' AS table_name, 'not_null_age_years' AS rule, 'error' AS severity, count(*) FILTER (WHERE age_years IS NULL) AS failures FROM clean_taps
  UNION ALL
  SELECT 'clean_taps' AS table_name, 'not_null_corridor_id' AS rule, 'error' AS severity, count(*) FILTER (WHERE corridor_id IS NULL) AS failures FROM clean_taps
  UNION ALL
  SELECT 'clean_taps' AS table_name, 'not_null_direction' AS rule, 'error' AS severity, count(*) FILTER (WHERE direction IS NULL) AS failures FROM clean_taps
  UNION ALL
  SELECT 'clean_taps' AS table_name, 'not_null_tap_in_stop_id' AS rule, 'warn' AS severity, count(*) FILTER (WHERE tap_in_stop_id IS NULL) AS failures FROM clean_taps
  UNION ALL
  SELECT 'clean_taps' AS table_name, 'not_null_tap_in_time' AS rule, 'error' AS severity, count(*) FILTER (WHERE tap_in_time IS NULL) AS failures FROM clean_taps
  UNION ALL
  SELECT 'clean_taps' AS table_name, 'not_null_has_tap_out' AS rule, 'error' AS severity, count(*) FILTER (WHERE has_tap_out IS NULL) AS failures FROM clean_taps
  UNION ALL
  SELECT 'clean_taps' AS table_name, 'unique_transaction_id' AS rule, 'error' AS severity, (SELECT count(*) FROM (SELECT transaction_id FROM clean_taps WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1)) AS failures
  UNION ALL
  SELECT 'clean_taps' AS table_name, 'accepted_values_card_bank' AS rule, 'error' AS severity, count(*) FILTER (WHERE card_bank IS NOT NULL AND card_bank NOT IN ('dki', 'emoney', 'brizzi', 'bni', 'online', 'flazz')) AS failures FROM clean_taps
  UNION ALL
  SELECT 'clean_taps' AS table_name, 'accepted_values_card_sex' AS rule, 'error' AS severity, count(*) FILTER (WHERE card_sex IS NOT NULL AND card_sex NOT IN ('F', 'M')) AS failures FROM clean_taps
  UNION ALL
  SELECT 'clean_taps' AS table_name, 'accepted_values_direction' AS rule, 'error' AS severity, count(*) FILTER (WHERE direction IS NOT NULL AND direction NOT IN (0, 1)) AS failures FROM clean_taps
  UNION ALL
  SELECT 'clean_taps' AS table_name, 'range_birth_year' AS rule, 'error' AS severity, count(*) FILTER (WHERE birth_year < 1920 OR birth_year > 2020) AS failures FROM clean_taps
  UNION ALL
  SELECT 'clean_taps' AS table_name, 'range_age_years' AS rule, 'error' AS severity, count(*) FILTER (WHERE age_years < 3 OR age_years > 103) AS failures FROM clean_taps
  UNION ALL
  SELECT 'clean_taps' AS table_name, 'range_pay_amount' AS rule, 'error' AS severity, count(*) FILTER (WHERE pay_amount < 0 OR pay_amount > 20000) AS failures FROM clean_taps
  UNION ALL
  SELECT 'stops' AS table_name, 'not_null_stop_id' AS rule, 'error' AS severity, count(*) FILTER (WHERE stop_id IS NULL) AS failures FROM stops
  UNION ALL
  SELECT 'stops' AS table_name, 'not_null_stop_name' AS rule, 'error' AS severity, count(*) FILTER (WHERE stop_name IS NULL) AS failures FROM stops
  UNION ALL
  SELECT 'stops' AS table_name, 'not_null_lat' AS rule, 'error' AS severity, count(*) FILTER (WHERE lat IS NULL) AS failures FROM stops
  UNION ALL
  SELECT 'stops' AS table_name, 'not_null_lon' AS rule, 'error' AS severity, count(*) FILTER (WHERE lon IS NULL) AS failures FROM stops
  UNION ALL
  SELECT 'stops' AS table_name, 'unique_stop_id' AS rule, 'error' AS severity, (SELECT count(*) FROM (SELECT stop_id FROM stops WHERE stop_id IS NOT NULL GROUP BY stop_id HAVING count(*) > 1)) AS failures
  UNION ALL
  SELECT 'stops' AS table_name, 'range_lat' AS rule, 'error' AS severity, count(*) FILTER (WHERE lat < -8 OR lat > -5) AS failures FROM stops
  UNION ALL
  SELECT 'stops' AS table_name, 'range_lon' AS rule, 'error' AS severity, count(*) FILTER (WHERE lon < 106 OR lon > 107.5) AS failures FROM stops
  UNION ALL
  SELECT 'corridors' AS table_name, 'not_null_corridor_id' AS rule, 'error' AS severity, count(*) FILTER (WHERE corridor_id IS NULL) AS failures FROM corridors
  UNION ALL
  SELECT 'corridors' AS table_name, 'not_null_corridor_name' AS rule, 'error' AS severity, count(*) FILTER (WHERE corridor_name IS NULL) AS failures FROM corridors
  UNION ALL
  SELECT 'corridors' AS table_name, 'unique_corridor_id' AS rule, 'error' AS severity, (SELECT count(*) FROM (SELECT corridor_id FROM corridors WHERE corridor_id IS NOT NULL GROUP BY corridor_id HAVING count(*) > 1)) AS failures
  UNION ALL
  SELECT 'trips' AS table_name, 'not_null_transaction_id' AS rule, 'error' AS severity, count(*) FILTER (WHERE transaction_id IS NULL) AS failures FROM trips
  UNION ALL
  SELECT 'trips' AS table_name, 'not_null_hour_of_day' AS rule, 'error' AS severity, count(*) FILTER (WHERE hour_of_day IS NULL) AS failures FROM trips
  UNION ALL
  SELECT 'trips' AS table_name, 'not_null_day_of_week' AS rule, 'error' AS severity, count(*) FILTER (WHERE day_of_week IS NULL) AS failures FROM trips
  UNION ALL
  SELECT 'trips' AS table_name, 'not_null_trip_date' AS rule, 'error' AS severity, count(*) FILTER (WHERE trip_date IS NULL) AS failures FROM trips
  UNION ALL
  SELECT 'trips' AS table_name, 'not_null_is_complete_trip' AS rule, 'error' AS severity, count(*) FILTER (WHERE is_complete_trip IS NULL) AS failures FROM trips
  UNION ALL
  SELECT 'trips' AS table_name, 'unique_transaction_id' AS rule, 'error' AS severity, (SELECT count(*) FROM (SELECT transaction_id FROM trips WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1)) AS failures
  UNION ALL
  SELECT 'trips' AS table_name, 'range_hour_of_day' AS rule, 'error' AS severity, count(*) FILTER (WHERE hour_of_day < 0 OR hour_of_day > 23) AS failures FROM trips
  UNION ALL
  SELECT 'trips' AS table_name, 'range_day_of_week' AS rule, 'error' AS severity, count(*) FILTER (WHERE day_of_week < 1 OR day_of_week > 7) AS failures FROM trips
  UNION ALL
  SELECT 'trips' AS table_name, 'range_duration_min' AS rule, 'error' AS severity, count(*) FILTER (WHERE duration_min < 0 OR duration_min > 300) AS failures FROM trips
  UNION ALL
  SELECT 'trips' AS table_name, 'range_distance_km' AS rule, 'error' AS severity, count(*) FILTER (WHERE distance_km < 0 OR distance_km > 100) AS failures FROM trips
  UNION ALL
  SELECT 'daily_ridership' AS table_name, 'not_null_trip_date' AS rule, 'error' AS severity, count(*) FILTER (WHERE trip_date IS NULL) AS failures FROM daily_ridership
  UNION ALL
  SELECT 'daily_ridership' AS table_name, 'not_null_corridor_id' AS rule, 'error' AS severity, count(*) FILTER (WHERE corridor_id IS NULL) AS failures FROM daily_ridership
  UNION ALL
  SELECT 'daily_ridership' AS table_name, 'not_null_total_trips' AS rule, 'error' AS severity, count(*) FILTER (WHERE total_trips IS NULL) AS failures FROM daily_ridership
  UNION ALL
  SELECT 'daily_ridership' AS table_name, 'range_total_trips' AS rule, 'error' AS severity, count(*) FILTER (WHERE total_trips < 1 OR total_trips > 10000) AS failures FROM daily_ridership
  UNION ALL
  SELECT 'daily_ridership' AS table_name, 'range_total_revenue' AS rule, 'error' AS severity, count(*) FILTER (WHERE total_revenue < 0 OR total_revenue > 50000000) AS failures FROM daily_ridership
  UNION ALL
  SELECT 'corridor_stats' AS table_name, 'not_null_corridor_id' AS rule, 'error' AS severity, count(*) FILTER (WHERE corridor_id IS NULL) AS failures FROM corridor_stats
  UNION ALL
  SELECT 'corridor_stats' AS table_name, 'not_null_total_trips' AS rule, 'error' AS severity, count(*) FILTER (WHERE total_trips IS NULL) AS failures FROM corridor_stats
  UNION ALL
  SELECT 'corridor_stats' AS table_name, 'unique_corridor_id' AS rule, 'error' AS severity, (SELECT count(*) FROM (SELECT corridor_id FROM corridor_stats WHERE corridor_id IS NOT NULL GROUP BY corridor_id HAVING count(*) > 1)) AS failures
  UNION ALL
  SELECT 'corridor_stats' AS table_name, 'range_total_trips' AS rule, 'error' AS severity, count(*) FILTER (WHERE total_trips < 1 OR total_trips > 50000) AS failures FROM corridor_stats
  UNION ALL
  SELECT 'corridor_stats' AS table_name, 'range_completion_rate_pct' AS rule, 'error' AS severity, count(*) FILTER (WHERE completion_rate_pct < 0 OR completion_rate_pct > 100) AS failures FROM corridor_stats
  UNION ALL
  SELECT 'corridor_stats' AS table_name, 'assert_positive_revenue' AS rule, 'error' AS severity, count(*) FILTER (WHERE total_revenue < 0) AS failures FROM corridor_stats
  UNION ALL
  SELECT 'stop_performance' AS table_name, 'not_null_stop_id' AS rule, 'error' AS severity, count(*) FILTER (WHERE stop_id IS NULL) AS failures FROM stop_performance
  UNION ALL
  SELECT 'stop_performance' AS table_name, 'not_null_total_boardings' AS rule, 'error' AS severity, count(*) FILTER (WHERE total_boardings IS NULL) AS failures FROM stop_performance
  UNION ALL
  SELECT 'stop_performance' AS table_name, 'not_null_performance_score' AS rule, 'error' AS severity, count(*) FILTER (WHERE performance_score IS NULL) AS failures FROM stop_performance
  UNION ALL
  SELECT 'stop_performance' AS table_name, 'unique_stop_id' AS rule, 'error' AS severity, (SELECT count(*) FROM (SELECT stop_id FROM stop_performance WHERE stop_id IS NOT NULL GROUP BY stop_id HAVING count(*) > 1)) AS failures
  UNION ALL
  SELECT 'stop_performance' AS table_name, 'range_total_boardings' AS rule, 'error' AS severity, count(*) FILTER (WHERE total_boardings < 1 OR total_boardings > 100000) AS failures FROM stop_performance
  UNION ALL
  SELECT 'stop_performance' AS table_name, 'range_performance_score' AS rule, 'error' AS severity, count(*) FILTER (WHERE performance_score < 0 OR performance_score > 100) AS failures FROM stop_performance
  UNION ALL
  SELECT 'stop_performance' AS table_name, 'assert_stop_score_range' AS rule, 'error' AS severity, count(*) FILTER (WHERE performance_score < 0 OR performance_score > 100) AS failures FROM stop_performance
  UNION ALL
  SELECT 'surge_analysis' AS table_name, 'not_null_corridor_id' AS rule, 'error' AS severity, count(*) FILTER (WHERE corridor_id IS NULL) AS failures FROM surge_analysis
  UNION ALL
  SELECT 'surge_analysis' AS table_name, 'not_null_hour_of_day' AS rule, 'error' AS severity, count(*) FILTER (WHERE hour_of_day IS NULL) AS failures FROM surge_analysis
  UNION ALL
  SELECT 'surge_analysis' AS table_name, 'not_null_day_of_week' AS rule, 'error' AS severity, count(*) FILTER (WHERE day_of_week IS NULL) AS failures FROM surge_analysis
  UNION ALL
  SELECT 'surge_analysis' AS table_name, 'not_null_demand_index' AS rule, 'error' AS severity, count(*) FILTER (WHERE demand_index IS NULL) AS failures FROM surge_analysis
  UNION ALL
  SELECT 'surge_analysis' AS table_name, 'range_hour_of_day' AS rule, 'error' AS severity, count(*) FILTER (WHERE hour_of_day < 0 OR hour_of_day > 23) AS failures FROM surge_analysis
  UNION ALL
  SELECT 'surge_analysis' AS table_name, 'range_day_of_week' AS rule, 'error' AS severity, count(*) FILTER (WHERE day_of_week < 1 OR day_of_week > 7) AS failures FROM surge_analysis
  UNION ALL
  SELECT 'surge_analysis' AS table_name, 'range_demand_index' AS rule, 'error' AS severity, count(*) FILTER (WHERE demand_index < 0 OR demand_index > 20) AS failures FROM surge_analysis
)
