-- uses: network_demand
SELECT hour_of_day, CAST(sum(trip_count) AS BIGINT) AS trip_count FROM network_demand GROUP BY hour_of_day
