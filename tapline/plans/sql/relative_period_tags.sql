-- uses: trips
SELECT trip_date, days_offset, week_offset, month_offset, week_offset = -1 AS is_last_week, month_offset = -1 AS is_last_month
FROM (
  SELECT trip_date,
    CAST(trip_date - DATE '2023-05-01' AS INTEGER) AS days_offset,
    CAST(((trip_date - CAST(isodow(trip_date) - 1 AS INTEGER)) - (DATE '2023-05-01' - CAST(isodow(DATE '2023-05-01') - 1 AS INTEGER))) / 7 AS INTEGER) AS week_offset,
    CAST((year(trip_date) - 2023) * 12 + month(trip_date) - 5 AS INTEGER) AS month_offset
  FROM (SELECT DISTINCT trip_date FROM trips)
)
