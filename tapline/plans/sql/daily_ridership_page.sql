-- uses: daily_ridership
SELECT * FROM daily_ridership ORDER BY trip_date, corridor_id LIMIT 1000
