-- uses: trips
WITH daily AS (
  SELECT corridor_id, trip_date, count(*) AS trips FROM trips GROUP BY corridor_id, trip_date
),
grown AS (
  SELECT *, ln(trips) - ln(lag(trips) OVER (PARTITION BY corridor_id ORDER BY trip_date)) AS growth FROM daily
),
judged AS (
  SELECT *, avg(growth) OVER t AS usual_growth, stddev_samp(growth) OVER t AS deviation
  FROM grown
  WINDOW t AS (PARTITION BY corridor_id ORDER BY trip_date RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
),
scored AS (
  SELECT *, (growth - usual_growth) / CASE WHEN deviation > 1e-12 * greatest(1.0, abs(usual_growth)) THEN deviation END AS sigma
  FROM judged
)
SELECT corridor_id, trip_date, trips, growth, usual_growth, deviation, sigma FROM scored WHERE abs(sigma) > 3
