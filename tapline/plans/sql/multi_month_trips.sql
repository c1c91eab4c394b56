-- uses: monthly_trips
SELECT * FROM monthly_trips
