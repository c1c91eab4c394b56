-- uses: trips
WITH parts AS (
  SELECT day, greatest(tap_in_time, day) AS begin_at, least(tap_out_time, day + INTERVAL 1 DAY) AS end_at
  FROM (
    SELECT tap_in_time, tap_out_time, unnest(generate_series(date_trunc('day', tap_in_time), tap_out_time - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day
    FROM trips WHERE tap_out_time > tap_in_time
  )
), changes AS (
  SELECT day, begin_at AS moment, 1 AS change FROM parts UNION ALL SELECT day, end_at, -1 FROM parts
), under_way AS (
  SELECT DISTINCT day, moment, sum(change) OVER (PARTITION BY day ORDER BY moment) AS trips FROM changes
)
SELECT CAST(day AS DATE) AS travel_date, peak_trips, peak_at, travel_hours
FROM (SELECT day, max(trips) AS peak_trips, arg_min(moment, (-trips, moment)) AS peak_at FROM under_way GROUP BY day)
JOIN (SELECT day, sum(epoch_us(end_at - begin_at)) / 3.6e9 AS travel_hours FROM parts GROUP BY day) USING (day)
