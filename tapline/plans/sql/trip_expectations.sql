-- uses: trips
WITH figures AS (
  SELECT 'unnamed_corridors' AS rule, 0 AS lo, 0 AS hi,
    (SELECT count(*) FROM (SELECT corridor_id FROM trips GROUP BY 1 HAVING count(corridor_name) = 0))::DOUBLE AS observed
  UNION ALL SELECT 'tap_out_leftovers', 0, 0, (SELECT count(*) FROM trips WHERE NOT has_tap_out AND tap_out_time IS NOT NULL)
  UNION ALL SELECT 'zero_distance', 0, 0, (SELECT count(*) FROM trips WHERE is_complete_trip AND distance_km = 0)
  UNION ALL SELECT 'missing_banks', 0, 0, (SELECT count(*) FROM (VALUES ('dki'), ('emoney'), ('brizzi'), ('bni'), ('online'), ('flazz')) b(bank)
    WHERE NOT EXISTS (SELECT 1 FROM trips WHERE card_bank = bank))
  UNION ALL SELECT 'sex_set', 0, 0, (SELECT count(*) FROM (SELECT DISTINCT card_sex FROM trips) a
    FULL JOIN (VALUES ('F'), ('M')) b(sex) ON card_sex = sex WHERE card_sex IS NULL OR sex IS NULL)
  UNION ALL SELECT 'covered_days', 30, 30, (SELECT count(DISTINCT trip_date) FROM trips)
  UNION ALL SELECT 'median_fare', 0, 20000, (SELECT quantile_cont(pay_amount, 0.5) FROM trips)
  UNION ALL SELECT 'duration_p95', 0, 300, (SELECT quantile_cont(duration_min, 0.95) FROM trips)
  UNION ALL SELECT 'max_daily_revenue', 0, 50000000,
    (SELECT max(r) FROM (SELECT sum(pay_amount) AS r FROM trips GROUP BY trip_date, corridor_id))
)
SELECT rule, observed, coalesce(observed BETWEEN lo AND hi, true) AS passed FROM figures
