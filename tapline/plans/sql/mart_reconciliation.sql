-- uses: trips, daily_ridership
SELECT coalesce(t.trip_date, d.trip_date) AS trip_date,
  coalesce(t.trips, 0) AS trips, coalesce(d.mart_trips, 0) AS mart_trips,
  coalesce(t.trips, 0) - coalesce(d.mart_trips, 0) AS difference
FROM (SELECT trip_date, count(*) AS trips FROM trips GROUP BY trip_date) t
FULL OUTER JOIN (SELECT trip_date, CAST(sum(total_trips) AS BIGINT) AS mart_trips FROM daily_ridership GROUP BY trip_date) d
  ON t.trip_date = d.trip_date
