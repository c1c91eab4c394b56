-- uses: daily_ridership
SELECT * FROM daily_ridership
