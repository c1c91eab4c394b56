-- uses: clean_taps
SELECT corridor_id, rule, value FROM (
  UNPIVOT (
    SELECT corridor_id, min(pay_amount) AS min_fare, max(pay_amount) AS max_fare,
      avg(pay_amount) AS mean_fare, stddev_samp(pay_amount) AS stdev_fare
    FROM clean_taps GROUP BY corridor_id
  ) ON min_fare, max_fare, mean_fare, stdev_fare INTO NAME rule VALUE value
)
WHERE (rule IN ('min_fare', 'max_fare', 'mean_fare') AND (value < 0 OR value > 20000))
   OR (rule = 'stdev_fare' AND (value < 0 OR value > 10000))
