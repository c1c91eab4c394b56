-- uses: trips
SELECT trip_date, corridor_id,
  max(corridor_name) AS corridor_name,
  count(*) AS total_trips,
  count_if(has_tap_out) AS complete_trips,
  count_if(NOT has_tap_out) AS incomplete_trips,
  sum(pay_amount) AS total_revenue,
  round(avg(pay_amount), 2) AS avg_fare,
  count(DISTINCT card_id) AS unique_riders
FROM trips GROUP BY trip_date, corridor_id
