-- uses: trips
SELECT corridor_id, upper(card_sex) AS sex,
  CASE WHEN age_years BETWEEN 15 AND 80 THEN CAST(age_years // 10 * 10 AS INTEGER) END AS age_band,
  count(*) AS trips, count(DISTINCT card_id) AS unique_riders, sum(pay_amount) AS total_spent,
  count(*) / sum(count(*)) OVER (PARTITION BY corridor_id) AS trip_share
FROM trips GROUP BY 1, 2, 3
