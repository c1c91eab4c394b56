-- uses: trips
WITH boarded AS (SELECT tap_in_stop_id, trip_date FROM trips WHERE tap_in_stop_id IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(trip_date), max(trip_date), INTERVAL 1 DAY)) AS DATE) AS trip_date FROM boarded),
filled AS (
  SELECT s.tap_in_stop_id, d.trip_date, count(b.trip_date) AS boardings
  FROM (SELECT DISTINCT tap_in_stop_id FROM boarded) s CROSS JOIN days d
  LEFT JOIN boarded b ON b.tap_in_stop_id = s.tap_in_stop_id AND b.trip_date = d.trip_date
  GROUP BY 1, 2
), changes AS (
  SELECT *, CAST(boardings - lag(boardings, 7) OVER (PARTITION BY tap_in_stop_id ORDER BY trip_date) AS DOUBLE) AS change FROM filled
), usual AS (
  SELECT *, count(change) OVER before AS known, avg(change) OVER before AS mean, stddev_samp(change) OVER before AS spread
  FROM changes WINDOW before AS (PARTITION BY tap_in_stop_id ORDER BY trip_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT tap_in_stop_id, trip_date, boardings, change, (change - mean) / spread AS sigma
FROM usual WHERE known = 7 AND spread >= 1e-9 AND abs((change - mean) / spread) > 3
