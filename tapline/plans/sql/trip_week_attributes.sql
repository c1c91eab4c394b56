-- uses: trips
SELECT trip_date,
  CAST(trip_date - CAST(dayofweek(trip_date) AS INTEGER) AS DATE) AS week_start,
  CAST(trip_date - CAST(dayofweek(trip_date) AS INTEGER) + 6 AS DATE) AS week_end,
  CAST(ceil(dayofyear(trip_date) / 7) AS INTEGER) AS week_of_year,
  CAST(trip_date - CAST(isodow(trip_date) - 1 AS INTEGER) AS DATE) AS iso_week_start,
  CAST(trip_date - CAST(isodow(trip_date) - 1 AS INTEGER) + 6 AS DATE) AS iso_week_end,
  CAST(weekofyear(trip_date) AS INTEGER) AS iso_week_of_year
FROM (SELECT DISTINCT trip_date FROM trips)
