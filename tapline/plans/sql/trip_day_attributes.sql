-- uses: trips
SELECT trip_date,
  CAST(isodow(trip_date) AS INTEGER) AS iso_day_of_week,
  CAST(dayofweek(trip_date) + 1 AS INTEGER) AS day_of_week,
  CAST(dayofmonth(trip_date) AS INTEGER) AS day_of_month,
  CAST(dayofyear(trip_date) AS INTEGER) AS day_of_year,
  strftime(trip_date, '%a') AS day_name,
  strftime(trip_date, '%b') AS month_name,
  CAST(year(trip_date) AS INTEGER) AS year,
  CAST(month(trip_date) AS INTEGER) AS month
FROM (SELECT DISTINCT trip_date FROM trips)
