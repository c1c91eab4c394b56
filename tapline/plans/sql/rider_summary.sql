-- uses: trips
SELECT card_id, count(*) AS trips, count(DISTINCT trip_date) AS active_days,
  count(DISTINCT corridor_id) AS corridors_used, sum(pay_amount) AS total_spent,
  min(tap_in_time) AS first_tap_in, max(tap_in_time) AS last_tap_in
FROM trips GROUP BY card_id
