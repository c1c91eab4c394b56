-- uses: stop_performance
SELECT * FROM stop_performance
