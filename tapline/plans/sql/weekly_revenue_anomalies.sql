-- uses: monthly_trips
WITH span AS (SELECT min(trip_date) AS lo, max(trip_date) AS hi FROM monthly_trips),
weeks AS (
  SELECT DISTINCT CAST(date_trunc('week', d) AS DATE) AS week_start
  FROM (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS d, lo, hi FROM span)
  WHERE date_trunc('week', d) >= lo AND date_trunc('week', d) + INTERVAL 6 DAY <= hi
),
revenues AS (
  SELECT c.corridor_id, w.week_start, coalesce(sum(t.pay_amount), 0) AS revenue
  FROM (SELECT DISTINCT corridor_id FROM monthly_trips) c CROSS JOIN weeks w
  LEFT JOIN monthly_trips t ON t.corridor_id = c.corridor_id AND date_trunc('week', t.trip_date) = w.week_start
  GROUP BY ALL
),
changes AS (
  SELECT *, level - lag(level) OVER (PARTITION BY corridor_id ORDER BY week_start) AS change
  FROM (SELECT *, CASE WHEN revenue > 0 THEN ln(revenue) ELSE 0 END AS level FROM revenues)
),
trends AS (
  SELECT *, avg(change) OVER w AS mean, stddev_samp(change) OVER w AS spread FROM changes
  WINDOW w AS (PARTITION BY corridor_id ORDER BY week_start ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
)
SELECT corridor_id, week_start, revenue, change, (change - mean) / spread AS sigma
FROM trends WHERE spread >= 1e-9 AND ((change - mean) / spread > 3 OR (change - mean) / spread < -2)
