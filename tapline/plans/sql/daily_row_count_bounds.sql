-- uses: trips
SELECT trip_date, corridor_id, count(*) AS rows FROM trips GROUP BY trip_date, corridor_id
HAVING count(*) < 1 OR count(*) > 10000
