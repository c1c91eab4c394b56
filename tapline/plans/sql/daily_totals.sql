-- uses: daily_ridership
SELECT trip_date, CAST(sum(total_trips) AS BIGINT) AS total_trips, coalesce(sum(total_revenue), 0.0) AS total_revenue
FROM daily_ridership GROUP BY trip_date
